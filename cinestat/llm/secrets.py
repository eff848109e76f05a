"""Credentials in text: wide candidates, then a random forest that removes false findings.

Candidates are long runs of key-like characters that mix letters and digits, and values given to
names such as ``password``. The forest judges each by its length, the changes between kinds of
characters, how much of it dictionary words cover, the path it was found under, and the words
before it. It learns from labelled findings: pass your own, or use ``published_formats``.

Everything runs as DataFrame functions. Null and empty texts have no candidates. A string that
occurs several times in a document is judged at each place by the words before it, and counts once,
with the place where it is most likely a credential.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestat.llm.rows import free_name, with_row_keys

#: In each pattern, the first group is the 40 characters before the value and the second the value.
_BEFORE = r"(?<=(.{40}|^.{0,39}))"
NAMED = rf"(?is)(?:passwords?|passwd|pwd|secret|token|credentials?|api[_-]?key|access[_-]?key|private[_-]?key)[\"']?\s*[:=]\s*[\"']?{_BEFORE}([^\s\"',;|]{{8,}})"
KEY_LIKE = rf"(?s)(?<![A-Za-z0-9+/_=-])(?=[A-Za-z0-9+/_-]{{16}}){_BEFORE}([A-Za-z0-9+/_-]{{16,}}+={{0,2}})"
WORD = rf"(?s)(?<![^\s\"',;|])(?=[^\s\"',;|]{{8}}){_BEFORE}([^\s\"',;|]{{8,}}+)"
#: Common words of names, paths and identifiers. What they cover of a candidate is not random.
DICTIONARY = (
    "about access account address admin application archive article attribute author background backup button cache category change "
    "class client code column comment commit common component config connection container content context control copy country custom "
    "data database date default delete description design device digest document download element email error event example export "
    "field file filter folder footer format function group handler header height history home html http image import index info input "
    "install item java json label language layout length level library license link list local login main manager master member menu "
    "message method mobile model module month name network number object online option order output package page param parent password "
    "path photo plugin policy post price print private process product profile project property public python query region register release "
    "remote report request resource response result return sample schema screen script search section secret security select server service "
    "session setting shop simple site size source spark start state static status stream string style submit support system table "
    "template test text theme thread time title token tool type update upload url user util value version video view web widget width window world year"
).split()
REDACTED = "[SECRET]"
THRESHOLD = 0.5

_NAMES = r"(?i)(pass(word|wd)?|pwd|secret|token|credential|api|auth|key)"
_HARMLESS = r"(?i)(commit|sha\d*|md5|hash|checksum|digest|uuid|guid|version|revision|build|integrity|etag|image|file|path|href|src|url)"


def _features(value: Column, before: Column, path: Column) -> dict[str, Column]:
    length, low = F.length(value), F.lower(value)
    share = lambda pattern: F.length(F.regexp_replace(value, pattern, "")) / length
    return {
        "length": length.cast("double"),
        "digits": share(r"[^0-9]"), "capitals": share(r"[^A-Z]"), "signs": share(r"[A-Za-z0-9]"), "beyond_hex": share(r"[0-9a-fA-F]"),
        "changes": F.regexp_count(value, F.lit(r"[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+")) / length,
        "distinct": F.size(F.array_distinct(F.split(value, ""))) / F.least(length, F.lit(40)),
        "dictionary": 1 - F.length(F.regexp_replace(low, "|".join(sorted(DICTIONARY, key=len, reverse=True)), "")) / length,
        "test_path": F.coalesce(path, F.lit("")).rlike(r"(?i)(test|example|sample|fixture|docs?/|lock)").cast("double"),
        "named": before.rlike(_NAMES + r"\W*\w{0,12}\W*$").cast("double"),
        "assigned": before.rlike(r"[:=]\s*[\"']?$").cast("double"),
        "harmless_name": before.rlike(_HARMLESS + r"\W*\w{0,12}\W*$").cast("double"),
    }


_FEATURES = ["length", "digits", "capitals", "signs", "beyond_hex", "changes", "distinct", "dictionary", "test_path", "named", "assigned", "harmless_name"]


def candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """Every string of the documents (doc_id, text, path column) that might be a credential, at each of its places.

    Returns doc_id, value, before (the 40 characters before that place), path, and row, which tells
    apart the rows of ``docs``. A value that both patterns find at a place is listed twice.
    """
    places = lambda pattern: F.arrays_zip(*[F.regexp_extract_all("text", F.lit(pattern), F.lit(group)).alias(name) for group, name in ((1, "before"), (2, "value"))])
    runs = F.filter(places(KEY_LIKE), lambda p: p["value"].rlike("[0-9]") & p["value"].rlike("[A-Za-z]"))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.col(path).alias("path"), "text", runs.alias("runs"), places(NAMED).alias("named"))
    # Values of names that are no such runs can stand elsewhere without their name. Few do, so only those are looked up.
    plain = F.array_except("named.value", "runs.value")
    free = F.when(F.size(plain) > 0, F.array_intersect(plain, F.regexp_extract_all("text", F.lit(WORD), F.lit(2))))
    rows = rows.withColumn("free", free)
    again = F.when(F.size("free") > 0, F.filter(places(WORD), lambda p: F.array_contains("free", p["value"]))).otherwise(F.slice("named", 1, 0))
    found = rows.select("row", "doc_id", "path", F.explode(F.concat("runs", "named", again)).alias("p"))
    return found.select("row", "doc_id", "p.value", "p.before", "path")


def published_formats(spark: SparkSession, rows: int = 6000) -> DataFrame:
    """Labelled findings made from the formats of common credentials and of what is mistaken for them.

    Returns value, before, path and label (1 for credentials). Values are digests of row numbers, no real keys.
    """
    text = lambda salt: F.sha2(F.concat(F.col("id").cast("string"), F.lit(salt)), 256)
    hexadecimal, other = text("a"), text("b")
    base64 = F.regexp_replace(F.base64(F.unhex(F.concat(text("c"), other))), "[^A-Za-z0-9]", "")
    pick = lambda values, salt: F.element_at(F.array(*map(F.lit, values)), (F.abs(F.xxhash64("id", F.lit(salt))) % len(values) + 1).cast("int"))
    words = F.concat(pick(DICTIONARY, 1), F.lit("_"), pick(DICTIONARY, 2), F.lit("-"), pick(DICTIONARY, 3), (F.col("id") % 1000).cast("string"))
    uuid = F.regexp_replace(F.substring(hexadecimal, 1, 32), "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5")
    name = F.concat(pick(["the ", "", "export ", "  ", "| "], 4), pick(["token", "api_key", "secret", "password", "ACCESS_KEY", "auth_token", "client_secret"], 5), pick([" = \"", "=", ": ", ": \"", " = '"], 6))
    harmless = F.concat(pick(["the ", "", "at ", "  "], 7), pick(["commit", "sha256", "checksum", "uuid", "revision", "integrity", "image", "file", "src"], 8), pick([" ", ": ", "=", " = \""], 9))
    prose = pick(["and then ", "see also ", "in the ", "called ", "of "], 10)
    kinds = [
        (F.substring(hexadecimal, 1, 40), name, 1), (F.substring(hexadecimal, 1, 32), name, 1), (F.upper(F.substring(hexadecimal, 1, 40)), F.upper(name), 1),
        (F.substring(base64, 1, 40), name, 1), (F.substring(base64, 1, 24), name, 1), (F.concat(pick(["key_live_", "pat_", "xapp-"], 11), F.substring(base64, 1, 32)), prose, 1),
        (F.substring(hexadecimal, 1, 40), harmless, 0), (hexadecimal, harmless, 0), (uuid, harmless, 0), (words, harmless, 0), (words, prose, 0), (words, name, 0),
        (F.substring(base64, 1, 40), harmless, 0), (uuid, prose, 0),
    ]
    kind = F.element_at(F.array(*[F.struct(v.alias("value"), b.alias("before"), F.lit(label).alias("label")) for v, b, label in kinds]), (F.col("id") % len(kinds) + 1).cast("int"))
    return spark.range(rows).select(kind.alias("k"), pick(["src/app", "docs/guide", "conf/prod", "tests/unit"], 12).alias("path")).select("k.*", "path")


def fit(findings: DataFrame) -> RandomForestClassificationModel:
    """The forest, from labelled findings (value, before, path, label)."""
    rows = findings.where("length(value) > 0").select(*[c.alias(n) for n, c in _features(F.col("value"), F.col("before"), F.col("path")).items()], F.col("label").cast("double").alias("label"))
    forest = RandomForestClassifier(numTrees=30, maxDepth=7, seed=1, featureSubsetStrategy="onethird")
    return forest.fit(VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(rows))


def scan(docs: DataFrame, model: RandomForestClassificationModel, path: str = "source") -> DataFrame:
    """One row for each candidate of each document: doc_id, value, before, probability, is_secret."""
    found = candidates(docs, path)
    features = _features(F.col("value"), F.col("before"), F.col("path"))
    rows = VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(found.withColumns(features))
    judged = model.transform(rows).select("row", "doc_id", "value", "before", vector_to_array("probability")[1].alias("score"))
    best = judged.groupBy("row", "doc_id", "value").agg(F.max(F.struct("score", "before")).alias("best"))
    return best.select("doc_id", "value", "best.before", F.col("best.score").alias("probability"), (F.col("best.score") >= THRESHOLD).alias("is_secret"))


def redact(docs: DataFrame, model: RandomForestClassificationModel, path: str = "source") -> DataFrame:
    """The documents with each credential replaced by ``[SECRET]``; all rows and columns stay.

    ``n_chars``, where there is one, follows the text. Ids can be missing or repeat, so rows get a key of
    their own, by which each gets its findings back.
    """
    rows, key = with_row_keys(docs)
    values = free_name(rows, "secret_values")
    found = scan(rows.select(F.col(key).alias("doc_id"), "text", F.col(path).alias("path")), model, "path").where("is_secret")
    secrets = found.groupBy(F.col("doc_id").alias(key)).agg(F.sort_array(F.collect_set("value"), asc=False).alias(values))
    joined = rows.join(secrets, key, "left")
    clean = F.coalesce(F.aggregate(values, F.col("text"), lambda text, secret: F.replace(text, secret, F.lit(REDACTED))), F.col("text"))
    new = {"text": clean}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(F.col(values).isNull(), F.col("n_chars")).otherwise(F.length(clean)).cast(docs.schema["n_chars"].dataType)
    return joined.select(*[new.get(name, F.col(f"`{name}`")).alias(name) for name in docs.columns])
