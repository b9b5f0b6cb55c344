"""Secret scans: a random forest tells real credentials from look-alikes.

Every long word of letters and digits is a candidate. Its features (length, changes between kinds of
characters, coverage by common words, the path it lies in and the words before it) are built-in
Spark expressions. The forest is trained on findings that people have labelled.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chandlery.llm.shared import let, set_aside

CANDIDATE = r"[A-Za-z0-9+/_-]{16,}={0,2}"

# Common word parts of English, German, French and Spanish; real words are mostly made of these.
WORD_PARTS = ("tion|ment|ción|keit|heit|lich|elle|ente|able|ough|ight|that|this|with|from|sch|ung|ing|the|and|que|ent|ion|"
              "eau|ous|est|ver|ble|ein|ich|her|ter|con|par|pro|com|age|ate|ive|al|an|ar|as|at|ch|de|ed|el|en|er|es|he|in|is|"
              "it|la|le|ll|ly|nd|nt|on|or|ou|re|ri|se|sh|st|te|th|ti|to|un|us|wh")
SECRET_WORDS = "token|secret|passw|pwd|credential|auth|bearer|apikey|api_key|access|private|key"
HARMLESS_WORDS = "sha1|sha256|md5|checksum|digest|commit|revision|uuid|guid|hash|etag|order|isbn|id|example|fingerprint"
TEST_PATHS = "test|example|sample|fixture|mock|docs?/|vendor|lock"
FEATURES = ("length", "kind_changes", "case_changes", "digits", "uppers", "distinct", "covered", "hex", "test_path",
            "secret_before", "harmless_before", "assigned")


def candidates(documents: DataFrame, near: int = 3) -> DataFrame:
    """One row per candidate of each ``text``: its place, ``value`` and ``before``, the text just before.

    ``word`` is the place of the run without white space that holds the value, ``part`` the value's place among
    the candidates of that run. ``before`` reaches back over ``near`` words, where earlier candidates of the run end
    a word too; but if a telling word stands between two candidates of a run, as in ``"id":"...","token":"..."``, only what is
    between them counts for the second. The other columns of ``documents`` stay. Null and empty texts have no
    candidates; every repeated row and every repeated value counts.
    """
    def in_word(words: Column, i: Column) -> Column:
        word, ahead = F.get(words, i), F.least(i, F.lit(near))
        values, gaps = F.regexp_extract_all(word, F.lit(CANDIDATE), F.lit(0)), F.split(word, CANDIDATE, -1)
        parts = F.struct(values.alias("values"), gaps.alias("gaps"), F.concat(
            F.slice(words, i - ahead + 1, ahead), F.zip_with(gaps, values, lambda gap, value: F.concat(gap, value))).alias("pieces"))

        def row(found: Column, value: Column, k: Column) -> Column:
            gap, end = F.get(found["gaps"], k), ahead + k
            pieces = F.slice(found["pieces"], F.greatest(F.lit(1), end - near + 1), F.least(end, F.lit(near)))
            alone = (k > 0) & F.lower(gap).rlike(rf"{SECRET_WORDS}|\b({HARMLESS_WORDS})\b")
            return F.struct(i.cast("long").alias("word"), k.cast("long").alias("part"), value.alias("value"),
                            F.when(alone, gap).otherwise(F.concat_ws(" ", pieces, gap)).alias("before"))

        return let(parts, lambda found: F.transform(found["values"], lambda value, k: row(found, value, k)))

    def found(words: Column) -> Column:
        places = F.filter(F.sequence(F.lit(0), F.size(words)),
                          lambda i: (F.char_length(F.get(words, i)) >= 16) & F.get(words, i).rlike(CANDIDATE))
        return F.flatten(F.transform(places, lambda i: in_word(words, i)))

    held = [c for c in documents.columns if c not in ("text", "word", "part", "value", "before", "_found")]
    return (documents.select(*held, let(F.split("text", r"[\x20\x09-\x0D]+"), found).alias("_found"))
            .select(*held, F.inline("_found")))


def measured(findings: DataFrame) -> DataFrame:
    """Add ``FEATURES`` to findings with ``value``, ``before`` and ``path``; null counts as empty."""
    value, before, path = (F.coalesce(c, F.lit("")) for c in ("value", "before", "path"))
    size = F.greatest(F.char_length(value), F.lit(1))

    def share(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / size

    return findings.withColumns({
        "length": F.char_length(value).cast("double"),
        "kind_changes": share("(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])"),
        "case_changes": share("(?<=[a-z])(?=[A-Z])|(?<=[A-Z]{2})(?=[a-z])"),
        "digits": share("[0-9]"), "uppers": share("[A-Z]"),
        "distinct": F.size(F.array_distinct(F.split(value, ""))) / size,
        "covered": 1 - F.char_length(F.regexp_replace(F.lower(value), WORD_PARTS, "")) / size,
        "hex": value.rlike("^([0-9a-f]+|[0-9A-F]+)$").cast("double"),
        "test_path": F.lower(path).rlike(TEST_PATHS).cast("double"),
        "secret_before": F.lower(before).rlike(SECRET_WORDS).cast("double"),
        "harmless_before": F.lower(before).rlike(rf"\b({HARMLESS_WORDS})\b").cast("double"),
        "assigned": before.rlike("[=:][\"'\\s]*$").cast("double")})


def train(labelled: DataFrame, trees: int = 20, depth: int = 6, seed: int = 3) -> PipelineModel:
    """Fit the forest on findings with ``value``, ``before``, ``path`` and ``label`` (1 secret, 0 not)."""
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    rows = vectors.transform(measured(labelled)).select("features", F.col("label").cast("double").alias("label"))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed).fit(rows)
    return PipelineModel([vectors, forest])


def judge(findings: DataFrame, model: PipelineModel, least: float = 0.5) -> DataFrame:
    """Add ``probability`` and ``is_secret`` to findings, in place of columns so named; all others stay as they are."""
    rows, held = set_aside(findings, ("value", "before", "path"), ("probability", "is_secret"))
    judged = model.transform(measured(rows)).withColumn("probability", vector_to_array("probability")[1])
    return judged.select(*held, "probability", (F.col("probability") >= least).alias("is_secret"))


def document_secrets(documents: DataFrame, labelled: DataFrame) -> DataFrame:
    """All candidates in ``documents`` (``doc_id``, ``text``, ``path``) with the forest's verdict.

    The values themselves are not repeated in the result, only their digests.
    """
    judged = judge(candidates(documents.select("doc_id", "text", "path")), train(labelled))
    return judged.select("doc_id", "word", "part", F.char_length("value").alias("length"), F.sha2("value", 256).alias("value_sha256"),
                         "probability", "is_secret")
