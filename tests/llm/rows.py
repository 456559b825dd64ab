"""Small document tables for the corpus tests. All texts in them are made up."""

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, print string, digest string"


def documents(spark, *texts):
    """A table with one row for each text, and columns whose names the operators also use."""
    rows = [(i, t, "en", f"s{i % 3}" if i % 4 else None, None if t is None else len(t), "mine", "own") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


#: Nulls, blanks, repeats and a very long text.
ODD = [None, "", " \n\t", "same text", "same text", "Same text", "word " * 200_000, "é" * 5000, "!?", None]
