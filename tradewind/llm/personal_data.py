"""Personal data spans from several weak labelers.

Patterns propose e-mail addresses, IP addresses, card and phone numbers. Looser ones propose
numbers after a word such as "phone", and addresses that are spelled out. Four
labelers then vote for, against or not at all on each proposal: the format check, a
gazetteer of usual endings and prefixes, cue words before it, and the characters that
touch it. Expectation-maximisation over the counts of each vote pattern estimates how
reliable every labeler is and how likely each pattern is personal data. From these
soft labels a final classifier is trained, which also knows the length of the span.

Proposals that pass their format check are always reported; the classifier adds
others that it is sure of.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from tradewind.llm.text import read_documents, stored

# Kinds in report order. The possessive quantifiers and look-behinds only keep a long run of
# characters from being tried again at each of its positions; they match the same text.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Looser proposals: a number without a plus sign after its cue word, and "bob at example dot com".
LOOSE = {
    "email": r"(?i)(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64} [(\[]?at[)\]]? [A-Za-z0-9-]{1,63}"
             r"(?: [(\[]?dot[)\]]? [A-Za-z0-9-]{1,63}){0,3} [(\[]?dot[)\]]? (?:com|org|net|edu|gov|info|io|de|fr|es|uk|eu)\b",
    "phone": r"(?i)(?<=\b(?:phone|tel|call|fax|mobile|cell)\b[^\p{L}0-9+]{1,8})(?<![0-9(])[(]?[0-9][0-9 ().-]{5,18}[0-9](?![0-9])",
}
SERIES = [(list(PATTERNS).index(kind), pattern) for kind, pattern in [*PATTERNS.items(), *LOOSE.items()]]
# Text without these holds no match of the series.
NEEDED = [r"@", r"\.", None, r"\+", r"(?i)\bdot\b", r"(?i)\b(?:phone|tel|call|fax|mobile|cell)\b"]
# Usual top-level domains, card issuer digits and country codes.
GAZETTEER = {
    "email": r"\.(com|org|net|edu|gov|info|io|de|fr|es|uk|eu)$",
    "ip": r"^(?!0|127\.|255\.)",
    "card": r"^(4|5[1-5]|2[2-7]|3[47]|6011|65)",
    "phone": r"^\+(1|7|2[07]|3[0-9]|4[0-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])",
}
# Words that announce each kind, in the characters before it.
CUES = {
    "email": r"(?i)\b(e-?mail|mail|contact|write to)\W*$",
    "ip": r"(?i)\b(ip|host|server|address)\W*$",
    "card": r"(?i)\b(card|visa|mastercard|amex|credit|debit)\W*(number|no)?\W*$",
    "phone": r"(?i)\b(phone|tel|call|fax|mobile|cell)\W*$",
}
LABELERS = ("check", "known", "cue", "touching")
CONTEXT_CHARS = 24
# Least probability at which the classifier adds a span.
MIN_PROBABILITY = 0.9
EM_ROUNDS = 50


def proposals(docs: DataFrame) -> DataFrame:
    """(row, doc_id, series, kind, start, end, span, before, after) of every pattern match, in code points.

    The text between two matches gives their distance, so running sums over a text's
    own matches give the offsets. A text without any has one row with a null span.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = []
    for series, ((kind, pattern), needed) in enumerate(zip(SERIES, NEEDED)):
        possible = text.rlike(needed) if needed else F.lit(True)
        found.append(F.when(possible, F.transform(
            F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("span"), F.split(text, pattern).alias("gap")),
            lambda m, i: F.struct(F.lit(series).alias("series"), F.lit(kind).alias("kind"), i.alias("i"), m["span"].alias("span"), m["gap"].alias("gap")),
        )).otherwise(F.array()))
    # the last gap has no match after it; it gives the characters behind the last match
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    pieces = rows.select("row", "doc_id", F.explode_outer(F.concat(*found)).alias("m"))
    pieces = pieces.select(
        "row", "doc_id", "m.series", "m.kind", "m.i", "m.span", F.length("m.gap").alias("_gap"),
        F.right("m.gap", F.lit(CONTEXT_CHARS)).alias("before"), F.left("m.gap", F.lit(1)).alias("_head"))
    order = Window.partitionBy("row", "series").orderBy("i")
    end = F.sum(F.col("_gap") + F.coalesce(F.length("span"), F.lit(0))).over(order)
    return pieces.select(
        "row", "doc_id", "series", "kind", "span", (end - F.length("span")).alias("start"), end.alias("end"), "before",
        F.coalesce(F.lead("_head").over(order), F.lit("")).alias("after"))


def format_check(kind: Column, span: Column) -> Column:
    """Whether a match obeys the rules of its kind beyond the pattern."""
    digits = F.regexp_replace(span, "[^0-9]", "")
    n = F.length(digits)
    parts = F.split(span, r"\.")
    small = F.forall(parts, lambda p: F.regexp_replace(p, "^0+(?=.)", "").rlike("^([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    # Luhn: from the right every second digit is doubled, and its two digits are added
    luhn = F.aggregate(
        F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(
            i % 2 == 1, d.try_cast("int") * 2 - F.when(d >= "5", 9).otherwise(0)).otherwise(d.try_cast("int"))),
        F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0))) % 10 == 0
    return (
        F.when(kind == 0, True).when(kind == 1, small)
        .when(kind == 2, F.when(n.between(12, 19), luhn).otherwise(False)).otherwise(n.between(9, 15)))


def votes(spans: DataFrame) -> DataFrame:
    """Adds one column per labeler: 1 for personal data, -1 against, 0 for no vote; and the ``shape``."""
    kind, span = F.col("kind"), F.col("span")

    def by_kind(patterns: dict[str, str], column: Column) -> Column:
        return F.coalesce(*[F.when(kind == i, column.rlike(p)) for i, p in enumerate(patterns.values())])

    digits = F.regexp_replace(span, r"[^0-9+]", "")
    # a loose number has no country code to know it by
    loose = F.col("series") >= len(PATTERNS)
    usual = F.when(loose & (kind == 3), F.length(digits).isin(7, 10, 11)).when(loose, True).otherwise(
        by_kind(GAZETTEER, F.when(kind >= 2, digits).otherwise(span)))
    sound = F.when(loose & (kind == 3), F.length(digits).between(7, 15)).when(loose, True).otherwise(format_check(kind, span))
    return spans.withColumn("valid", sound & ~loose).withColumns({
        "check": F.when(sound, 1).otherwise(-1),
        "known": F.when(usual, 1).otherwise(-1),
        "cue": F.when(by_kind(CUES, F.col("before")), 1).otherwise(0),
        "touching": F.when(F.col("before").rlike(r"[\p{L}0-9_.]$") | F.col("after").rlike(r"^[\p{L}0-9_]"), -1).otherwise(0),
        "shape": F.least(F.length(span), F.lit(40)),
    })


def fit_votes(counts: list[Row]) -> dict[tuple[int, ...], float]:
    """Log odds of personal data for every vote pattern, from the pattern counts of one kind."""
    accuracy = {name: 0.8 for name in LABELERS}
    prior = 0.5
    odds: dict[tuple[int, ...], float] = {}
    for _ in range(EM_ROUNDS):
        for row in counts:
            odds[tuple(row[name] for name in LABELERS)] = math.log(prior / (1 - prior)) + sum(
                row[name] * math.log(accuracy[name] / (1 - accuracy[name])) for name in LABELERS)
        chance = [(row, 1 / (1 + math.exp(-odds[tuple(row[name] for name in LABELERS)]))) for row in counts]
        total = sum(row["n"] for row in counts)
        prior = min(0.95, max(0.05, (sum(row["n"] * p for row, p in chance) + 1) / (total + 2)))
        for name in LABELERS:
            voted = sum(row["n"] for row, _ in chance if row[name])
            agreed = sum(row["n"] * (p if row[name] > 0 else 1 - p) for row, p in chance if row[name])
            # a labeler is taken to be better than a coin, and never perfect
            accuracy[name] = min(0.98, max(0.55, (agreed + 8) / (voted + 10)))
    return odds


def train_classifier(voted: DataFrame) -> list[tuple]:
    """(series, votes..., shape, probability) rows of the final classifier.

    Only counts of vote patterns and lengths reach the driver: at most a few thousand
    rows, whatever the number of spans.
    """
    counts = voted.groupBy("series", *LABELERS, "shape").agg(F.count(F.lit(1)).alias("n")).collect()
    table = []
    for series in sorted({row["series"] for row in counts}):
        mine = [row for row in counts if row["series"] == series]
        odds = fit_votes(mine)
        chance = {pattern: 1 / (1 + math.exp(-value)) for pattern, value in odds.items()}
        soft: dict[int, list[float]] = {}
        for row in mine:
            p = chance[tuple(row[name] for name in LABELERS)]
            yes_no = soft.setdefault(row["shape"], [1.0, 1.0])
            yes_no[0] += row["n"] * p
            yes_no[1] += row["n"] * (1 - p)
        yes, no = (sum(v[i] for v in soft.values()) for i in (0, 1))
        for row in mine:
            pattern = tuple(row[name] for name in LABELERS)
            a, b = soft[row["shape"]]
            value = odds[pattern] + math.log(a / yes) - math.log(b / no)
            table.append((series, *pattern, row["shape"], 1 / (1 + math.exp(-value))))
    return table


def find_personal_data(docs: DataFrame, min_probability: float = MIN_PROBABILITY) -> DataFrame:
    """One row per document: (doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans, n_added).

    The counts and the digest cover the matches that pass their format check;
    ``spans`` also has those that the classifier adds, ``n_added`` of them. A span is
    written ``kind:start:end`` in code points. Null and empty texts have none. Repeated
    rows get equal results. An empty table gives no rows.
    """
    spark = docs.sparkSession
    spans = stored(proposals(docs), "proposals")
    voted = stored(votes(spans.where(F.col("span").isNotNull())), "votes")
    keys = ["series", *LABELERS, "shape"]
    classifier = spark.createDataFrame(
        train_classifier(voted), "series int, " + ", ".join(f"{name} int" for name in LABELERS) + ", shape int, probability double")
    judged = voted.join(F.broadcast(classifier), keys, "left").where(
        F.col("valid") | (F.col("probability") >= min_probability)
    ).select("row", "doc_id", "kind", "start", "end", "valid")
    every = spans.select("row", "doc_id").distinct().withColumns(
        {"kind": F.lit(None).cast("int"), "start": F.lit(None).cast("long"), "end": F.lit(None).cast("long"), "valid": F.lit(False)})
    names = F.array(*[F.lit(kind) for kind in PATTERNS])
    shown = F.struct("start", "kind", F.concat_ws(":", F.get(names, F.col("kind")), "start", "end").alias("shown"))

    def joined(condition: Column) -> Column:
        return F.array_join(F.transform(F.sort_array(F.collect_list(F.when(condition, shown))), lambda s: s["shown"]), ",")

    found = F.col("kind").isNotNull()
    return judged.unionByName(every).groupBy("row", "doc_id").agg(
        *[F.count_if(F.col("valid") & (F.col("kind") == i)).alias(f"n_{kind}") for i, kind in enumerate(PATTERNS)],
        F.sha2(joined(F.col("valid")).cast("binary"), 256).alias("base_sha256"),
        joined(found).alias("spans"), F.count_if(found & ~F.col("valid")).alias("n_added"),
    ).drop("row")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data spans of every stored document."""
    return find_personal_data(read_documents(spark, folder))
