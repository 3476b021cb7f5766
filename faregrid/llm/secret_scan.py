"""Find secrets (keys, tokens, passwords) in documents and drop false findings with a random forest.

Candidates are long strings with digits.  Most are harmless: e-mail addresses,
account numbers, version strings.  The forest learns from labelled findings to
tell them apart by their length, how often the kind of character changes, how
much of them a dictionary explains, the path of the document and the words
next to them.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A candidate: at least 12 characters of these, one of them a digit.
CANDIDATE = r"(?<![\w+/=.@-])(?=[A-Za-z_+/=.@-]*[0-9])[A-Za-z0-9_+/=.@-]{12,}"
#: Characters on either side that count as neighbouring words.
NEAR_CHARS = 40
#: At most so many labelled findings are used to fit the forest.
MAX_TRAINING_ROWS = 20_000

#: Frequent words and word parts; a random string has few of them.
DICTIONARY = (
    "about after again all and any are back because been before being between both but can com come could data day did "
    "even example file first for from get give good great had has have her here him his home house how info into its just "
    "know last life like long look made mail make man many may more most much must name never new not now number off one "
    "only other our out over own page people place right said same see she should site some such take than that the their "
    "them then there these they thing think this time two under use user version very was way well were what when where "
    "which who will with work world would year you your able ing tion ment ness"
).split()
_SECRET_WORDS = r"(?i)(?:pass(?:word|wd|phrase)?|pwd|secret|token|api[_-]?key|access[_-]?key|private|credential|auth|bearer)\W*$"
_HARMLESS_PATH = r"(?i)(?:^|[\W_])(?:tests?|examples?|samples?|mocks?|fixtures?|docs?|demo)(?:$|[\W_])"

FEATURES = (
    "chars", "transitions", "dictionary", "capitals", "digits", "hexadecimal", "variety", "has_at", "dots",
    "named_secret", "assigned", "quoted", "harmless_path",
)


def findings(documents: DataFrame, path: str = "source") -> DataFrame:
    """``doc_id, finding, start_char, before, after`` and the features of every place of each candidate in each text.

    ``path`` names the column that says where a document comes from.  Null and
    empty texts have no findings.
    """
    # The pieces between matches and the matches take turns; their lengths add up to the places.
    matches = F.regexp_extract_all("text", F.lit(f"({CANDIDATE})"), 1)
    found = documents.select("doc_id", "text", F.col(path).alias("path"), matches.alias("matches")).filter(F.size("matches") > 0)
    found = found.withColumn("pieces", F.split("text", CANDIDATE, -1))
    ends = F.aggregate(
        F.arrays_zip("pieces", "matches"),
        F.array(F.lit(0)),
        lambda at, m: F.concat(at, F.array(F.element_at(at, -1) + F.length(m["pieces"]) + F.coalesce(F.length(m["matches"]), F.lit(0)))),
    )
    found = found.withColumn("ends", ends).select("doc_id", "text", "path", "ends", F.posexplode("matches").alias("i", "raw"))
    found = found.withColumn("raw_start", F.get("ends", F.col("i") + 1) - F.length("raw"))
    # "name=value" is one run of characters; the name belongs to the words before the value.
    name = F.regexp_extract("raw", r"^([A-Za-z_-]{2,30}=)[^=]", 1)
    found = found.withColumn("name", name).withColumn("finding", F.substr("raw", F.length("name") + 1))
    found = found.withColumn("start_char", F.col("raw_start") + F.length("name"))
    found = found.withColumn("before", F.substr("text", F.greatest(F.col("start_char") - NEAR_CHARS + 1, F.lit(1)), F.least(F.lit(NEAR_CHARS), F.col("start_char"))))
    found = found.withColumn("after", F.substr("text", F.col("start_char") + F.length("finding") + 1, F.lit(NEAR_CHARS)))
    return found.select("doc_id", "finding", "start_char", "before", "after", "path").select("*", *_features())


def _features() -> list[Column]:
    chars = F.length("finding")
    share = lambda pattern: F.regexp_count("finding", F.lit(pattern)) / chars
    values = (
        chars,
        share(r"[a-z](?=[^a-z])|[A-Z](?=[^A-Z])|[0-9](?=[^0-9])"),
        1 - F.length(F.regexp_replace(F.lower("finding"), "|".join(sorted(DICTIONARY, key=len, reverse=True)), "")) / chars,
        share("[A-Z]"), share("[0-9]"), share("[0-9a-f]"),
        F.size(F.array_distinct(F.split("finding", ""))) / chars,
        F.col("finding").contains("@"), share(r"\."),
        F.col("before").rlike(_SECRET_WORDS), F.col("before").rlike(r"[=:]\s*[\"']?$"), F.col("before").rlike(r"[\"']$"),
        F.coalesce(F.col("path").rlike(_HARMLESS_PATH), F.lit(False)),
    )
    return [v.cast("double").alias(n) for n, v in zip(FEATURES, values)]


def train_filter(labelled: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> PipelineModel | None:
    """A forest fitted to rows of ``findings`` with ``label`` (1: a secret); at most ``max_rows``, chosen by hash.

    With fewer than two kinds of label there is nothing to learn: None.
    """
    rows = labelled.filter("label in (0, 1)").orderBy(F.xxhash64("finding", "doc_id"), "finding", "doc_id", "start_char").limit(max_rows)
    rows = rows.select(*FEATURES, F.col("label").cast("double").alias("label"))
    if rows.select("label").distinct().count() < 2:
        return None
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    forest = RandomForestClassifier(numTrees=30, maxDepth=6, seed=11, featureSubsetStrategy="sqrt")
    model: RandomForestClassificationModel = forest.fit(assembler.transform(rows))
    return PipelineModel([assembler, model])


def secrets(found: DataFrame, model: PipelineModel | None, threshold: float = 0.5) -> DataFrame:
    """``doc_id, start_char, n_chars, shown, score`` of each of the ``findings`` that the forest takes for a secret.

    ``shown`` has only the first four characters.  Without a model all
    candidates are returned, with a null score.
    """
    if model is None:
        found = found.withColumn("score", F.lit(None).cast("double"))
    else:
        found = model.transform(found).withColumn("score", vector_to_array("probability")[1]).filter(F.col("score") >= threshold)
    shown = F.concat(F.substr("finding", F.lit(1), F.lit(4)), F.lit("..."))
    return found.select("doc_id", F.col("start_char").cast("long"), F.length("finding").alias("n_chars"), shown.alias("shown"), "score")
