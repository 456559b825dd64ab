"""URL filter: rules first, then templates learnt from labelled pages.

The paths of each host form a tree of segments. A template is a section of it, the
path without the page's name, at any depth and of any size. Only its own labels
speak for it: a section without labels is not judged by the sections beside it.

Segments with a digit, such as years and article numbers, are values rather than
names. Sections that differ only in values count as alike as far as their labels
agree: each labelled one is a single vote on those with few labels or none. In the
same way each path is one vote in its section, however many pages share it, and
has a template of its own for those pages.

Labelled branches of the same parent are merged when a test finds their shares of
blocked pages alike: what all of them show together then stands behind each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.tables import ascii_lower, broadcast_within, read_table, saved

#: A segment with a digit.
_VALUE = "(?<=/)[^/0-9]*+[0-9][^/]*+"
#: Pages are taken for blocked at this share, before any label, with the weight of so many labels or votes.
PRIOR_SHARE, PRIOR_LABELS = 0.1, 2.0
BLOCKED_FROM = 0.5
#: Two branches are alike if their shares are within so many standard errors of the difference.
ALIKE_WITHIN = 1.0

#: Host and start of the path, with the verdict. The longest rule that fits decides.
RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
#: Pages whose address has one of these words are examples of blocked pages.
BLOCKED_WORDS = ("adult", "bets", "casino", "pills", "poker", "porn", "spam", "viagra")
#: So are pages whose visible text has more than this share of characters other than letters and spaces.
MOST_MARKS = 0.1
#: One page in so many gets no label; templates are measured on those.
HELD_OUT = 5


def host_of(url: Column) -> Column:
    """What follows the first `://`, up to the path, A-Z in lower case; empty without `://` or for null."""
    return F.coalesce(ascii_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def path_of(url: Column) -> Column:
    """The path after the host, without query and fragment; empty without `://` or for null."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest rule whose host is `host` or a parent domain and whose path starts `path`, else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def section_of(path: Column) -> Column:
    """The path without the page's name. A slash after a value ends the name; after a word it ends a section."""
    return F.regexp_replace(F.regexp_replace(path, f"({_VALUE})/+$", "$1"), "/[^/]*$", "")


def _smoothed(blocked: Column, number: Column, before: Column | float) -> Column:
    """The share of `blocked` among `number` labels or votes, none for null, drawn towards the share `before`."""
    none = F.lit(0)
    return (F.coalesce(blocked, none) + before * PRIOR_LABELS) / (F.coalesce(number, none) + PRIOR_LABELS)


def example_label(url: Column, html: Column) -> Column:
    """Whether a page is an example of a blocked one, by its text and the words in its address; null without any text."""
    text = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1>|<[^>]*+>|\s+", "")
    marks = F.length(F.regexp_replace(text, r"\p{L}++", "")) / F.nullif(F.length(text), F.lit(0))
    return F.when(url.rlike(rf"(?i)(?<![a-z])(?:{'|'.join(BLOCKED_WORDS)})(?![a-z])"), True).otherwise(marks > MOST_MARKS)


def _merged_branches(branches: DataFrame) -> DataFrame:
    """(`host`, `shape`, `merged`, `merged_share`) of branches whose labels are like those of a sibling.

    `branches` has the `votes` on each `host` and `shape`, and how many are `for_block`.
    The branches of a parent are put in order of their share. Where the next one is not
    alike, a new wildcard begins. In the test each branch has one more vote for and against.
    """
    share, votes = (F.col("for_block") + 1) / (F.col("votes") + 2), F.col("votes") + 2
    branches = branches.filter("shape != ''").withColumns({
        "parent": F.regexp_replace("shape", "/[^/]*$", ""), "share": share, "variance": share * (1 - share) / votes
    })
    siblings = Window.partitionBy("host", "parent").orderBy("share", "shape")
    error = F.sqrt(F.col("variance") + F.lag("variance").over(siblings))
    apart = F.coalesce(F.col("share") - F.lag("share").over(siblings) > ALIKE_WITHIN * error, F.lit(False))
    wildcards = branches.withColumn("apart", apart.cast("int")).withColumn("wildcard", F.sum("apart").over(siblings))
    wildcards = saved(wildcards.select("host", "parent", "wildcard", "shape", "votes", "for_block"))
    key = ["host", "parent", "wildcard"]
    pooled = wildcards.groupBy(*key).agg(F.count(F.lit(1)).alias("n"), _smoothed(F.sum("for_block"), F.sum("votes"), PRIOR_SHARE).alias("merged_share"))
    pooled = saved(pooled.filter("n > 1").drop("n"))
    # The first wildcard of a parent is `*`, the next ones `*1`, `*2` and so on.
    name = F.concat("parent", F.lit("/*"), F.when(F.col("wildcard") > 0, F.col("wildcard").cast("string")).otherwise(""))
    return wildcards.join(broadcast_within(pooled), key).select("host", "shape", name.alias("merged"), "merged_share")


def judge(pages: DataFrame) -> DataFrame:
    """`pages` with the `template` of each, the template's `blocked_share` and the `verdict`, allow or block.

    `pages` has `id`, `host`, `path` and `is_blocked`, a page's label: true, false, or
    null for none. A label decides on its own page, and the template on all others.
    Templates without any evidence have the prior share, so their pages are allowed.
    """
    pages = pages.withColumn("section", section_of(F.col("path"))).withColumn("shape", F.regexp_replace("section", _VALUE, "*"))
    label = F.col("is_blocked").cast("int")
    paths = saved(
        pages.groupBy("host", "shape", "section", "path")
        .agg(F.count(label).alias("labels"), F.sum(label).alias("blocked"), F.count(F.lit(1)).alias("pages"))
        .filter("labels > 0")
    )
    votes = lambda share: (F.count(F.lit(1)).alias("votes"), F.sum(share).alias("for_block"))
    sections = saved(paths.groupBy("host", "shape", "section").agg(*votes(F.col("blocked") / F.col("labels"))))
    shapes = sections.filter("shape != section").groupBy("host", "shape").agg(*votes(F.col("for_block") / F.col("votes")))
    shapes = saved(shapes.select("host", "shape", _smoothed(F.col("for_block"), F.col("votes"), PRIOR_SHARE).alias("shape_share")))
    branches = _merged_branches(sections.groupBy("host", "shape").agg(F.sum("votes").alias("votes"), F.sum("for_block").alias("for_block")))
    sections = sections.select("host", "section", "votes", "for_block")
    # The label of a path's only page decides already.
    shared = saved(paths.filter("pages > labels").select("host", "path", "labels", "blocked"))

    pages = pages.join(broadcast_within(shapes), ["host", "shape"], "left").join(broadcast_within(saved(branches)), ["host", "shape"], "left")
    pages = pages.join(broadcast_within(sections), ["host", "section"], "left").join(broadcast_within(shared), ["host", "path"], "left")
    own_path, own_section = F.col("labels").isNotNull(), F.col("votes").isNotNull() | F.col("shape_share").isNull()
    share = _smoothed(F.col("for_block"), F.col("votes"), F.coalesce("merged_share", "shape_share", F.lit(PRIOR_SHARE)))
    share = F.when(own_path, _smoothed(F.col("blocked"), F.col("labels"), share)).otherwise(share)
    # The page's name and what may follow it.
    section = F.concat(F.coalesce("merged", F.when(own_section, F.col("section")).otherwise(F.col("shape"))), F.lit("/*/*"))
    return pages.withColumns({
        "template": F.concat("host", F.when(own_path, F.col("path")).otherwise(section)),
        "blocked_share": share,
        "verdict": F.when(F.coalesce("is_blocked", share >= BLOCKED_FROM), "block").otherwise("allow"),
    }).drop("section", "shape", "shape_share", "merged", "merged_share", "votes", "for_block", "labels", "blocked")


def labelled_pages(pages: DataFrame) -> DataFrame:
    """`pages` (page_id, url, html) with `host`, `path`, `rule`, the rule's verdict `by_rule`, and the `label` of each as an example."""
    url = F.col("url")
    pages = pages.select(F.col("page_id").alias("id"), host_of(url).alias("host"), path_of(url).alias("path"), example_label(url, F.col("html")).alias("example"))
    pages = pages.withColumn("rule", matching_rule(F.col("host"), F.col("path"), list(RULES)))
    by_rule = F.create_map(*[F.lit(x) for pair in RULES.items() for x in pair])[F.col("rule")]
    return pages.withColumn("by_rule", by_rule).withColumn("label", F.coalesce(F.col("by_rule") == "block", "example")).drop("example")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page with its host and path, the rule that fits, and the verdict of the rule or else of its template.

    A page's own label never decides: it is one vote in its template. Pages without a URL
    have an empty host and path; repeated pages share a verdict.
    """
    pages = saved(labelled_pages(read_table(spark, folder, "pages")))
    is_example = F.crc32(F.col("id").cast("string")) % HELD_OUT != 0
    by_template = F.when(F.col("blocked_share") >= BLOCKED_FROM, "block").otherwise("allow")
    return judge(pages.withColumn("is_blocked", F.when(is_example, F.col("label")))).select(
        F.col("id").alias("page_id"), "host", "path", "rule", F.coalesce("by_rule", by_template).alias("verdict"), "template", "blocked_share"
    )
