"""Personal data replaced by surrogates of the same type and format.

E-mail and IP addresses, phone, card and social security numbers, and names of
people are found by their form. A keyed hash of the entity picks its surrogate, so
the same person, number or address gets the same one in every document, and
without the key nobody can tell the original. Surrogates that two entities share,
or that are themselves an entity of the corpus, are drawn again until all differ.

Names are found by a common given name or a title before them. They keep their script, and
the gender that these tell; numbers keep their first digit, length and separators, and card
numbers a valid check digit.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import broadcast_within, packed, read_table, saved

#: Common given names by script and gender; they find names and replace them.
GIVEN_NAMES = {
    ("latin", "female"): (
        "Alice Amy Ana Andrea Anna Barbara Carmen Caroline Charlotte Christine Claire Clara Elena Elizabeth Emily Emma Eva Fatima Grace Hannah "
        "Helen Ingrid Isabel Jane Jennifer Jessica Julia Karen Kate Laura Linda Lisa Lucia Lucy Maria Marie Martha Mary Monika Nancy Olivia "
        "Patricia Paula Rachel Rosa Sandra Sarah Sofia Sophie Susan Ursula"
    ).split(),
    ("latin", "male"): (
        "Ahmed Alexander Andreas Andrew Anthony Antonio Ben Carlos Charles Christian Daniel David Edward Frank Fritz George Hans Henry Jack "
        "Jacques James Jean Jens John Jonas Joseph José Juan Karl Kevin Klaus Luis Lukas Mark Martin Michael Mohammed Nicolas Oliver Pablo Paul "
        "Pedro Peter Philipp Pierre Richard Robert Stefan Thomas William"
    ).split(),
    ("cyrillic", "female"): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия".split(),
    ("cyrillic", "male"): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
}
#: Titles before a name, by the gender they tell. Any capitalised words after them are a name.
TITLES = {
    "male": ["Mr", "Herr", "Herrn", "Monsieur", "Señor", "Господин"],
    "female": ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Госпожа"],
    "any": ["Dr", "Prof", "Professor"],
}
#: Attempts at a number of the same length, or an IPv4 address, before its surrogates get longer.
SAME_LENGTH_ATTEMPTS = 16
#: Surnames are put together from these, one for each hexadecimal digit.
SYLLABLES = {
    "latin": ["ba", "den", "fel", "gar", "hol", "kem", "lin", "mar", "nor", "pel", "ros", "sen", "tor", "vik", "wal", "zan"],
    "cyrillic": ["ба", "вел", "гор", "дан", "жил", "зор", "кор", "лан", "мир", "нов", "пол", "рос", "сен", "тар", "фед", "чер"],
}

def _any_name(script: str, initials: str) -> str:
    """Pattern of a script's names. The initials come first, as they rule out most places in a text."""
    return f"(?=[{initials}])(?:{'|'.join(name for (s, _), names in GIVEN_NAMES.items() if s == script for name in names)})"


_NAMES = f"(?:{_any_name('latin', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')}|{_any_name('cyrillic', 'А-Я')})"
_EMAIL = r"(?<![^\s@<>(),;:\x22\[\]|])[^\s@<>(),;:\x22\[\]|]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9]|\.[0-9])"
_CARD = r"(?<![0-9])[0-9]{4}[ -]?[0-9]{4}[ -]?[0-9]{4}[ -]?[0-9]{4}(?![0-9])"
_PHONE = r"\+[0-9]{1,3}[ .-]?\(?[0-9]{2,4}\)?(?:[ .-]?[0-9]{2,4}){2,3}(?![0-9])|\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}(?![0-9])|(?<![0-9-])[0-9]{3}-[0-9]{2,3}-[0-9]{4}(?![0-9-])"
_WORD_OF_NAME = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}++(?:-\p{Lu}\p{Ll}++)?(?!\p{L})"
_TITLE = rf"(?=[DFHMPSГ])(?:{'|'.join(t for titles in TITLES.values() for t in titles)})\.? "
_PERSON = rf"(?<!\p{{L}})(?:{_NAMES} {_WORD_OF_NAME}|{_TITLE}{_WORD_OF_NAME}(?: {_WORD_OF_NAME})?)"
ENTITY = "|".join((_EMAIL, _IP, _CARD, _PHONE, _PERSON))
#: Every entity has one of these; most texts have none and are not searched further.
_HINT = rf"[0123456789@]|{_NAMES}|{_TITLE}"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with `value` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def _name(entity: Column) -> Column:
    """A person's name without its title."""
    return F.regexp_replace(entity, f"^{_TITLE}", "")


def _kind(entity: Column) -> Column:
    """email, ip, number, or a name's script with its gender, `any` if unknown, or `surname` if it has no other part."""
    kind = F.when(entity.contains("@"), "email").when(~entity.rlike(r"^\p{L}"), F.when(entity.rlike(f"^{_IP}$"), "ip").otherwise("number"))
    name, script = _name(entity), F.when(entity.rlike(r"\p{IsCyrillic}"), "cyrillic ").otherwise("latin ")
    kind = kind.when(~name.contains(" "), F.concat(script, F.lit("surname")))
    for (of_script, gender), names in GIVEN_NAMES.items():
        kind = kind.when(F.substring_index(name, " ", 1).isin(names), f"{of_script} {gender}")
    for gender in ("male", "female"):
        kind = kind.when(F.regexp_extract(entity, r"^\p{L}+", 0).isin(TITLES[gender]), F.concat(script, F.lit(gender)))
    return kind.otherwise(F.concat(script, F.lit("any")))


def _identity(entity: Column) -> Column:
    """What all spellings of an entity share: digits of numbers, lower case of all else, names without title."""
    return F.when(_kind(entity) == "number", F.regexp_replace(entity, "[^0-9]", "")).otherwise(F.lower(_name(entity)))


def _digits(hexadecimal: Column) -> Column:
    return F.translate(hexadecimal, "abcdef", "258147")


def _pick(values: list[str], hexadecimal: Column) -> Column:
    return F.get(F.array(*map(F.lit, values)), (F.conv(hexadecimal, 16, 10).cast("int") % len(values)))


def _with_check_digit(number: Column, identity: Column) -> Column:
    """`number` with a valid check digit at the end if `identity`, a card number, has one."""
    body = F.substring(number, 1, 15)
    valid = F.filter(F.array(*[F.lit(str(d)) for d in range(10)]), lambda digit: F.call_function("luhn_check", F.concat(body, digit)))
    return F.when((F.length(identity) == 16) & (F.length(number) == 16) & F.call_function("luhn_check", identity), F.concat(body, F.get(valid, 0))).otherwise(number)


def _surrogate(identity: Column, kind: Column, attempt: Column, key: str) -> Column:
    """The replacement's identity.

    Later attempts at a name add syllables. Numbers get more digits and IPv4 addresses become those of
    the IPv6 documentation range after SAME_LENGTH_ATTEMPTS, so that surrogates never run out.
    """
    drawn = F.sha2(F.concat_ws("\x1f", F.lit(key), kind, identity, attempt.cast("string")), 256)
    return _once(drawn, lambda drawn: _spelled(drawn, identity, kind, attempt))


def _spelled(drawn: Column, identity: Column, kind: Column, attempt: Column) -> Column:
    """The surrogate that the hexadecimal digits `drawn` stand for."""
    more = F.greatest(attempt - SAME_LENGTH_ATTEMPTS, F.lit(0))
    number = F.concat(F.substring(identity, 1, 1), F.substring(_digits(drawn), F.lit(1), F.length(identity) - 1 + more))
    octets = [F.conv(F.substring(drawn, 2 * i + 1, 2), 16, 10) for i in range(4)]
    value = F.when(kind == "email", F.concat(F.translate(F.substring(drawn, 1, 16), "0123456789", "ghijkmnpqr"), F.lit("@example.org")))
    documented = F.concat(F.lit("2001:db8:"), F.array_join(F.array(*[F.substring(drawn, 4 * i + 1, 4) for i in range(6)]), ":"))
    value = value.when(kind == "ip", F.when(more > 0, documented).otherwise(F.concat_ws(".", *octets))).when(kind == "number", _with_check_digit(number, identity))
    digits = F.split(F.substring(drawn, F.lit(9), F.lit(3) + attempt), "")
    for script, syllables in SYLLABLES.items():
        surname = F.initcap(F.array_join(F.transform(digits, partial(_pick, syllables)), ""))
        value = value.when(kind == f"{script} surname", surname)
        given = {gender: names for (of_script, gender), names in GIVEN_NAMES.items() if of_script == script}
        for gender, names in (given | {"any": [name for names in given.values() for name in names]}).items():
            value = value.when(kind == f"{script} {gender}", F.concat(_pick(names, F.substring(drawn, 1, 6)), F.lit(" "), surname))
    return value


def _in_format(entity: Column, kind: Column, surrogate: Column) -> Column:
    """A number's new digits in the places of the old ones, with any more at the end; other surrogates as they are."""
    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"))

    def in_places(new: Column) -> Column:
        def put(done: Column, char: Column) -> Column:
            digit = char.between("0", "9")
            return F.struct(
                F.concat(done["text"], F.when(digit, F.substring(new, done["next"], F.lit(1))).otherwise(char)).alias("text"),
                (done["next"] + digit.cast("int")).alias("next"),
            )

        return F.aggregate(F.split(entity, ""), start, put, lambda done: F.concat(done["text"], F.substring(new, done["next"], F.length(new))))

    return _once(surrogate, lambda new: F.when(kind == "number", in_places(new)).otherwise(new))


def _entities(text: Column) -> Column:
    found = F.regexp_extract_all(text, F.lit(f"({ENTITY})"), F.lit(1))
    return F.when(text.rlike(_HINT), found).otherwise(F.array().cast("array<string>"))


def draw_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """(`identity`, `kind`, `attempt`) for distinct entities; at these attempts all surrogates differ from each other and from every entity."""
    attempts = entities.select("identity", "kind", F.lit(0).alias("attempt"))
    real = entities.select("kind", F.col("identity").alias("value"), F.lit("").alias("identity"))  # before any drawn one
    while True:
        drawn = saved(attempts.withColumn("value", F.lower(_surrogate(F.col("identity"), F.col("kind"), F.col("attempt"), key))))
        holders = drawn.select("kind", "value", "identity").union(real).groupBy("kind", "value")
        clashes = saved(holders.agg(F.min("identity").alias("holder"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n"))
        if clashes.isEmpty():
            return drawn.drop("value")
        again = F.coalesce(F.col("holder") != F.col("identity"), F.lit(False)).cast("int")
        attempts = drawn.join(clashes, ["kind", "value"], "left").select("identity", "kind", (F.col("attempt") + again).alias("attempt"))


def _new_part(parts: Column, word: Column) -> Column:
    """What stands for `word` if it is part of a name in the same text, else null."""
    return F.get(F.filter(parts, lambda part: part["old"] == word), 0)["new"]


def replace_entities(docs: DataFrame, key: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(`doc`, `text`, `entities`): every row of `docs` as a struct, its text with surrogates, and how many were put in.

    Where a text names a person in full, each part of the name is also replaced on its
    own, as in `Ms Schmidt` or `Anna`, by that part of the surrogate. If two people in a text
    share a part, it takes the first one's. Null texts stay null, texts without entities stay
    as they are, and repeated rows get the same text.
    """
    row_id, text = F.col(f"doc.`{id_column}`"), F.col(f"doc.`{text_column}`")
    rows = packed(docs).withColumns({"found": _entities(text), "same": F.xxhash64(text)})
    named = rows.select(row_id.alias("id"), "same", F.explode("found").alias("entity")).select(
        "id", "same", _identity(F.col("entity")).alias("identity"), _kind(F.col("entity")).alias("kind")
    )
    named = saved(named.distinct())
    redrawn = draw_surrogates(named.select("identity", "kind").distinct(), key).filter("attempt > 0")
    # Only documents with an entity that was drawn again need to look up its attempt.
    attempts = F.map_from_entries(F.collect_set(F.struct(F.concat_ws(" ", "kind", "identity"), "attempt")))
    lookups = broadcast_within(saved(named.join(redrawn, ["identity", "kind"]).groupBy("id", "same").agg(attempts.alias("attempts")).withColumnRenamed("same", "in_text")), 1 << 20)

    def with_surrogate(known: Column) -> Column:
        attempt = F.coalesce(F.col("attempts")[F.concat_ws(" ", known["kind"], known["identity"])], F.lit(0))
        return _in_format(known["entity"], known["kind"], _surrogate(known["identity"], known["kind"], attempt, key))

    def replaced(entity: Column) -> Column:
        return _once(F.struct(entity.alias("entity"), _kind(entity).alias("kind"), _identity(entity).alias("identity")), with_surrogate)

    def parts_of(entity: Column) -> Column:
        old, new = F.split(_name(entity), " "), F.split(replaced(entity), " ")
        return F.array(*[F.struct(F.element_at(old, i).alias("old"), F.element_at(new, i).alias("new")) for i in (1, -1)])

    def in_place(entity: Column) -> Column:
        name = F.coalesce(F.when(_kind(entity).endswith("surname"), _new_part(F.col("parts"), _name(entity))), replaced(entity))
        return F.concat(F.regexp_extract(entity, f"^{_TITLE}", 0), name)

    def rest(words: Column) -> Column:
        each = F.regexp_extract_all(words, F.lit(r"(\p{L}[\p{L}'’-]*+|\P{L}++)"), F.lit(1))
        renamed = F.array_join(F.transform(each, lambda word: F.coalesce(_new_part(F.col("parts"), word), word)), "")
        return F.when(F.size("parts") > 0, renamed).otherwise(words)

    full_names = F.filter(F.array_distinct("found"), lambda entity: _name(entity).rlike(r"^\p{L}[^@]* "))
    rows = rows.join(lookups, row_id.eqNullSafe(F.col("id")) & (F.col("same") == F.col("in_text")), "left")
    rows = rows.withColumn("parts", F.flatten(F.transform(full_names, parts_of)))
    between = F.split(text, ENTITY, -1)
    new = F.array_join(F.transform(between, lambda part, i: F.concat(rest(part), F.coalesce(in_place(F.get("found", i)), F.lit("")))), "")
    return rows.select(
        "doc", F.when(F.size("found") > 0, new).otherwise(text).alias("text"), F.greatest(F.size("found"), F.lit(0)).cast("long").alias("entities")
    )


def private_documents(spark: SparkSession, folder: str, key: str = "a key of the data owner") -> DataFrame:
    """Every document with its personal data replaced."""
    return replace_entities(read_table(spark, folder, "documents"), key).select("doc.doc_id", "text", F.col("entities").alias("n_entities"))
