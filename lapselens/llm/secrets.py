"""Find credentials in texts and sort out false positives with a random forest.

Candidates are long runs of letters, digits and a few marks with a digit
among them, and whatever is assigned to a name like password or token.  The
forest judges each by its length, how its characters change from one class to
another, how much of it common words cover, the path of its text, and the
words beside it.  It learns from labelled findings: made-up ones of many kinds
(``findings.py``), and yours if you pass some.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapselens.llm.common import written
from lapselens.llm.findings import example_texts

RUN = r"A-Za-z0-9+/_\-"
LONG = rf"(?<![{RUN}])(?=[A-Za-z+/_\-]*+[0-9])[{RUN}]{{16,}}+={{0,2}}"
# Characters that no text should hold.
START, END = "\ufdd0", "\ufdd1"
CREDENTIAL_WORDS = "token|secret|passw|passphrase|pwd|api.?key|access.?key|private.?key|credential|auth(?!ors?\\b)"
# A name with a credential word in it and what assigns to it, up to the value or its quote.
ASSIGNED = (rf"(?<![{RUN}.])(?=[{RUN}.]*?(?i:{CREDENTIAL_WORDS}))[{RUN}.]++(?: (?i:key))?"
            r"[\\\"'\]]*+(?:\s*+[:=]++>?|>)\s*+(?:(?i:bearer|basic)\s++)?")
# Values in quotes end at the same quote, others at white space, a quote, a tag or the next assignment.
QUOTED = r"(\\?[\"'`])(?!\2)([^\r\n]+?)(?=(?<!\\)\2)"
BARE = r"(?![,;)}\](\[{]*+(?:\s|$))([^\s\"'`<]+?)(?=[,;)}\]]*+(?:[\s\"'`<]|$)|[,;&][\w.\-]++[:=])"
CANDIDATE = f"({ASSIGNED})(?:{QUOTED}|{BARE})|({LONG})"
EXAMPLE_WORDS = "test|example|sample|dummy|fixture|placeholder|docs?/"
# Words beside values that look random and are no secret.
PLAIN_WORDS = (r"\b(?:commit|merged?|sha\d*|md5|checksum|digest|hash|etag|uuid|id|order|invoice|account|card|serial|tracking|"
               r"request|number|version|revision|image)\b")
# How well-known keys start.
KEY_FORMATS = "^(?:AKIA|ASIA|AIza|gh[opsu]_|glpat-|sk_live_|xox[bp]-)"
# A word is common if it is at least one in so many of all plain words.
COMMON_WORD = 2_000
# Own labelled findings of each kind that the forest learns from at most, drawn by hash.
TRAINING_FINDINGS = 10_000
FEATURES = ["length", "digit_share", "upper_share", "hex_share", "changes", "distinct_share", "covered", "key_format",
            "path_example", "word_credential", "word_plain", "word_example", "assigned"]


def common_words(docs: DataFrame, text_col: str = "text", one_in: int = COMMON_WORD) -> list[str]:
    """Every plain word of 4 to 12 letters that is at least one in ``one_in`` of them, by a frequent-items sketch."""
    words = docs.select(F.explode(F.split(F.lower(text_col), r"\s+")).alias("word"))
    words = words.where(F.char_length("word").between(4, 12) & F.col("word").rlike("^[a-z]+$"))
    found = words.agg(F.count("word").alias("n"), F.expr(f"approx_top_k(word, {one_in}, {32 * one_in})").alias("top")).first()
    return sorted(x["item"] for x in found["top"] or [] if x["item"] and x["count"] * one_in >= found["n"])


def find_candidates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str | None = None
) -> DataFrame:
    """Every candidate with its word number ``position``, ``value``, neighbours ``before`` and ``after``, and ``path``."""
    # One pass marks where values start and end; the text's own marks make way.
    plain = F.translate(F.col(text_col), START + END, "\ufffd\ufffd")
    marked = F.regexp_replace(plain, CANDIDATE, f"$1$2{START}$3$4$5{END}")
    looked = docs.select(F.col(id_col), (F.col(path_col) if path_col else F.lit(None)).cast("string").alias("path"),
                         marked.alias("marked"))
    looked = looked.select(id_col, "path", F.split("marked", r"\s+").alias("words"), F.split("marked", START).alias("values"))

    def starts(i: Column) -> Column:
        own = F.split(F.get("words", i), START)
        return F.transform(F.slice(own, 1, F.size(own) - 1), lambda text: F.struct(
            i.alias("position"), F.concat_ws(" ", F.get("words", i - 2), F.get("words", i - 1), text).alias("before")))

    places = F.filter(F.sequence(F.lit(0), F.size("words") - 1), lambda i: F.contains(F.get("words", i), F.lit(START)))
    found = F.zip_with(F.flatten(F.transform(places, starts)), F.slice("values", F.lit(2), F.size("values")),
                       lambda place, value: F.struct(place["position"].alias("position"), place["before"].alias("before"), value.alias("value")))
    rest = F.substring_index("value", END, -1)
    return looked.where(F.size("values") > 1).select(id_col, "path", F.inline(found)).select(
        id_col, "path", "position", F.substring_index("value", END, 1).alias("value"),
        F.translate("before", START + END, "").alias("before"), F.regexp_extract(rest, r"^\S*\s*\S*", 0).alias("after"))


def _share(pattern: str) -> Column:
    """Share of the value's characters that a pattern matches."""
    return 1 - F.char_length(F.regexp_replace("value", pattern, "")) / F.char_length("value")


def with_features(candidates: DataFrame, dictionary: list[str]) -> DataFrame:
    """Add the columns ``FEATURES``, all numbers."""
    covered = _share("(?i)" + "|".join(sorted(dictionary, key=len, reverse=True))) if dictionary else F.lit(0.0)
    changes = r"(?<=[0-9])(?=[^0-9])|(?<=[a-z])(?=[^a-z])|(?<=[A-Z])(?=[^A-Z])"
    beside = F.concat_ws(" ", "before", "after")

    def flag(text: Column, pattern: str) -> Column:
        return F.coalesce(text.rlike(f"(?i){pattern}"), F.lit(False)).cast("double")

    return candidates.withColumns({
        "length": F.char_length("value").cast("double"),
        "digit_share": _share("[0-9]"),
        "upper_share": _share("[A-Z]"),
        "hex_share": _share("[0-9a-f]"),
        "changes": F.regexp_count("value", F.lit(changes)) / F.char_length("value"),
        "distinct_share": F.size(F.array_distinct(F.split("value", ""))) / F.char_length("value"),
        "covered": covered,
        "key_format": F.col("value").rlike(KEY_FORMATS).cast("double"),
        "path_example": flag(F.col("path"), EXAMPLE_WORDS),
        "word_credential": flag(F.col("before"), CREDENTIAL_WORDS),
        "word_plain": flag(beside, PLAIN_WORDS),
        "word_example": flag(beside, EXAMPLE_WORDS),
        "assigned": flag(F.col("before"), "[=:]\\W*$"),
    })


def training_findings(spark: SparkSession, dictionary: list[str], labelled: DataFrame | None = None) -> DataFrame:
    """``label`` and ``FEATURES`` of the made-up findings and up to ``TRAINING_FINDINGS`` of ``labelled`` per label."""
    examples = example_texts(spark, dictionary)
    known = find_candidates(examples, path_col="path").join(examples.select("doc_id", "label"), "doc_id")
    known = with_features(known, dictionary).select("label", *FEATURES)
    for label in (0.0, 1.0) if labelled is not None else ():
        own = labelled.where(F.col("label") == label).orderBy(F.xxhash64("value", "before")).limit(TRAINING_FINDINGS)
        known = known.unionByName(with_features(own, dictionary).select(F.col("label").cast("double").alias("label"), *FEATURES))
    return known


def scan_secrets(
    docs: DataFrame, labelled: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text",
    path_col: str | None = None, min_score: float = 0.5,
) -> DataFrame:
    """Credentials in the texts, without their values.

    Returns ``id_col``, ``position`` (number of the word), ``length``,
    ``value_sha256`` and ``score``.  ``labelled`` has the columns of
    ``find_candidates`` and ``label`` (1 for a real credential, 0 for none);
    the forest learns from them besides the made-up findings.  Null and empty
    texts have no candidates; repeated rows give repeated findings.
    """
    dictionary = common_words(docs, text_col)
    featured = written(with_features(find_candidates(docs, id_col, text_col, path_col), dictionary), "candidates")
    known = written(training_findings(docs.sparkSession, dictionary, labelled), "labelled")
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="_features")
    forest = RandomForestClassifier(
        featuresCol="_features", labelCol="label", numTrees=40, maxDepth=8, seed=11).fit(assembler.transform(known))
    judged = forest.transform(assembler.transform(featured)).withColumn("score", vector_to_array("probability")[1])
    return judged.where(F.col("score") >= min_score).select(
        id_col, "position", F.col("length").cast("int").alias("length"), F.sha2("value", 256).alias("value_sha256"), "score")
