"""Secrets in texts: patterns propose candidates, a random forest removes the false ones.

Candidates are runs of 16 or more characters with a digit, whatever of 8 or more
characters is assigned to a name such as ``password`` or ``api_key``, and the password
of a URL with credentials.

The forest sees a candidate's length, how its characters change kind, how much of it
common words cover, whether it looks like a path or an address, and the words around
it. It learns from labelled findings; ``labelled_findings`` makes a set of them from
the formats of real keys and of their look-alikes (checksums, ids, paths, long names).
Only DataFrame operations and MLlib are used.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LEAST_CHARS = 16
# Names to which secrets are assigned, and what stands between name and secret.
NAMED = r"(?i:token|secret|passw(?:or)?d|passphrase|pwd|api.?key|access.?key|private.?key|credentials?)"
ASSIGNED = r"[\"']?\s{0,3}[=:]\s{0,3}[\"']?"
# The short look-behind spares most positions the long one.
CANDIDATE = (r"(?<=:)(?<=://[^\s/:@]{0,40}:)[^\s/@]{8,}+(?=@)"
             rf"|(?<=[=:]\s{{0,3}}[\"']?)(?<={NAMED}{ASSIGNED})[^\s\"'<>,;=:][^\s\"'<>,;]{{7,}}+"
             rf"|(?<![A-Za-z0-9+/=_.@-])(?![A-Za-z0-9_.-]{{0,40}}{NAMED}=[^\s\"'<>,;=:][^\s\"'<>,;]{{7}})"
             r"(?=[A-Za-z+/=_.@-]*+[0-9])[A-Za-z0-9+/=_.@-]{16,}+")
# Words that real secrets rarely hold.
COMMON = ("the|and|for|with|this|that|from|your|example|sample|test|dummy|user|name|file|data|main|index|version|image|"
          "page|http|https|www|com|org|net|src|lib|bin|home|doc|mail|order|number|report|table|model|config|value|"
          "required|optional|disabled|enabled|undefined|default|null|none|true|false|string|environ|expired|changed|"
          "invalid|missing|forgotten|incorrect|function|localhost|settings|please|cannot|should|must")
SECRET_WORDS = r"(token|secret|passw|pwd|api.?key|apikey|access.?key|private.?key|credential|bearer|auth)"
OTHER_WORDS = r"(sha|md5|commit|hash|checksum|digest|uuid|guid|revision|build|path|file|url|order|isbn|invoice)"
FEATURES = ["chars", "changes", "digits", "uppers", "variety", "hex", "covered", "slashes", "dots", "secret_near",
            "other_near", "assigned"]


def with_features(findings: DataFrame) -> DataFrame:
    """Add the forest's features to rows with ``secret`` and ``before`` (the text just before it)."""
    s, n = F.col("secret"), F.greatest(F.length("secret"), F.lit(1))
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace("secret", "[a-z]+", "a"), "[A-Z]+", "B"), "[0-9]+", "1")
    near = F.lower("before")
    count = lambda pattern: F.length(s) - F.length(F.regexp_replace(s, pattern, ""))
    number = lambda condition: condition.cast("double")
    return findings.withColumns({
        "chars": n.cast("double"),
        "changes": F.length(kinds) / n,
        "digits": count("[0-9]") / n,
        "uppers": count("[A-Z]") / n,
        "variety": F.size(F.array_distinct(F.split(s, ""))) / F.least(n, F.lit(32)),
        "hex": number(s.rlike("^([0-9a-f]+|[0-9A-F]+)$")),
        "covered": count(f"(?i)({COMMON})") / n,
        "slashes": count("/").cast("double"),
        "dots": count("[.@]").cast("double"),
        "secret_near": number(near.rlike(SECRET_WORDS)),
        "other_near": number(near.rlike(OTHER_WORDS)),
        "assigned": number(near.rlike("[=:]\\s*[\"']?$")),
    })


def labelled_findings(spark: SparkSession, rows: int = 6000) -> DataFrame:
    """Made-up candidates ``(before, secret, label)``, label 1 for secrets, from hashes of row numbers."""
    h = F.sha2(F.col("id").cast("string"), 256)
    mixed = F.translate(F.base64(F.unhex(h)), "+/=", "xYz")
    number = F.conv(F.substring(h, 1, 8), 16, 10)
    pick = lambda options, salt: F.element_at(F.array(*map(F.lit, options)), (F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(len(options))) + 1).cast("int"))
    named = pick(["token = \"", "api_key: ", "SECRET='", "password=", "the access key ", "Authorization: Bearer ", "TOKEN = \""], 1)
    plain = pick(["commit ", "sha256: ", "see file ", "order number ", "md5=", "build ", "the uuid ", "url: "], 2)
    loose = pick(["the word ", "and then ", "it was = ", "of ", ""], 3)
    words = F.concat(pick(["user", "report", "image", "example", "main"], 4), pick(["_data_", "-file-", "/src/", ".index."], 5),
                     pick(["version", "table", "model", "page"], 6), F.substring(number, 1, 3))
    address = F.concat(pick(["the", "and", "info", "mail"], 7), F.lit("."), F.substring(number, 1, 2), F.lit("@mail.example.com"))
    assigned = pick(["password = ", "password: ", "passwd=", "secret = '", "api_key = \"", "pwd: ", "token="], 8)
    letters = F.translate(F.substring(mixed, 1, 40), "0123456789", "")
    size = lambda text: F.substring(text, F.lit(1), (F.pmod(F.xxhash64("id", F.lit(9)), F.lit(8)) + 8).cast("int"))
    spoken = F.concat(pick(["sunny", "tiger", "dragon", "blue", "coffee", "summer"], 10), pick(["flower", "river", "monkey", "horse", "castle"], 11))
    filler = pick(["required", "optional", "disabled", "undefined", "os.environ", "settings.value", "forgotten", "incorrect",
                   "config.default", "function(user)", "missing.", "your-password-must", "changed."], 12)
    address_of = pick(["postgres://admin:", "https://user:", "redis://default:", "amqp://app:"], 14)
    forms = [
        (address_of, F.substring(mixed, 1, 24), 1), (address_of, size(mixed), 1), (address_of, spoken, 1),
        (assigned, size(mixed), 1), (assigned, size(letters), 1), (assigned, letters, 1), (assigned, spoken, 1),
        (assigned, F.concat(spoken, F.substring(number, 1, 2)), 1), (assigned, filler, 0), (assigned, filler, 0), (assigned, filler, 0),
        (named, F.substring(h, 1, 40), 1), (named, F.upper(F.substring(h, 1, 40)), 1), (named, F.substring(mixed, 1, 32), 1),
        (named, F.substring(h, 1, 32), 1), (loose, F.concat(F.lit("AKIA"), F.upper(F.substring(mixed, 1, 16))), 1),
        (loose, F.concat(F.lit("ghp_"), F.substring(mixed, 1, 36)), 1), (loose, F.concat(F.lit("sk_live_"), F.substring(mixed, 1, 24)), 1),
        (named, F.substring(mixed, 1, 40), 1),
        (plain, F.substring(h, 1, 40), 0), (plain, h, 0), (plain, F.substring(h, 1, 32), 0), (loose, words, 0), (named, words, 0),
        (loose, address, 0), (named, address, 0), (loose, F.concat(number, number), 0), (plain, F.concat(number, number), 0),
        (plain, F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4), F.substring(h, 17, 12)), 0),
    ]
    rows_of = F.array(*(F.struct(b.alias("before"), s.alias("secret"), F.lit(y).alias("label")) for b, s, y in forms))
    return (spark.range(rows).select(F.element_at(rows_of, (F.pmod("id", F.lit(len(forms))) + 1).cast("int")).alias("row"))
            .select("row.*"))


def train_secrets(spark: SparkSession, findings: DataFrame | None = None) -> PipelineModel:
    """Fit the forest on labelled findings ``(before, secret, label)``."""
    rows = with_features(labelled_findings(spark) if findings is None else findings)
    forest = RandomForestClassifier(numTrees=30, maxDepth=7, seed=5, featuresCol="vector", labelCol="label")
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="vector"), forest]).fit(rows)


def find_secrets(docs: DataFrame, model: PipelineModel) -> DataFrame:
    """``(doc_id, position, secret, probability, is_secret)`` for every candidate of every
    text, in order. Null and empty texts have none."""
    # The text between two candidates is what comes before the second.
    found = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter(F.col("text").rlike(CANDIDATE))
             .withColumn("secrets", F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)))
             .withColumn("between", F.transform(F.split("text", CANDIDATE), lambda t: F.right(t, F.lit(40))))
             .select("doc_id", F.posexplode(F.arrays_zip("secrets", "between")).alias("position", "one"))
             .select("doc_id", "position", F.col("one.secrets").alias("secret"), F.coalesce("one.between", F.lit("")).alias("before"))
             .filter("secret is not null"))
    return (model.transform(with_features(found))
            .select("doc_id", "position", "secret", vector_to_array("probability")[1].alias("probability"))
            .withColumn("is_secret", F.col("probability") >= 0.5))


def redact_secrets(docs: DataFrame, model: PipelineModel, mark: str = "[SECRET]", id_col: str = "doc_id") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced where it stands; the same characters elsewhere, and
    other columns, stay. ``id_col`` tells rows apart."""
    found = (find_secrets(docs.select(F.col(id_col).alias("doc_id"), "text"), model).filter("is_secret")
             .groupBy(F.col("doc_id").alias("id")).agg(F.collect_set("position").alias("places")))
    # The row travels as one column, so its names cannot clash with ours.
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.struct("*").alias("row")).join(found, "id", "left")
    text = F.col("row")["text"]
    parts = F.arrays_zip(F.split(text, CANDIDATE).alias("between"), F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)).alias("candidate"))
    clean = F.array_join(F.transform(parts, lambda part, place: F.concat(
        part["between"], F.when(F.array_contains("places", place), F.lit(mark)).otherwise(F.coalesce(part["candidate"], F.lit(""))))), "")
    clean = F.when(F.col("places").isNull(), text).otherwise(clean)
    return rows.select(*(clean.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))
