"""Jobs that list, check, split and profile the corpus manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folia.operators import batches, manifest, profile, splits
from folia.plans.common import (
    IMAGE_MANIFEST_CTE, LEAF_ROOT, MANIFEST_CTE, VOCABULARY_CTE, image_manifest, leaf_files, leaf_manifest, table)
from folia.sources.corpus import one_folder_below


def scan_image_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus manifest: one row per visible, non-empty file one folder below the root."""
    return leaf_manifest(spark, tables_dir)


SCAN_IMAGE_FOLDER_SQL = f"WITH {MANIFEST_CTE} SELECT sample_id, path, file_name, label, length FROM manifest"


def class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest rows per class label."""
    return profile.class_counts(leaf_manifest(spark, tables_dir))


CLASS_COUNTS_SQL = f"WITH {MANIFEST_CTE} SELECT label, count(*) AS n FROM manifest GROUP BY label ORDER BY label"


def class_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted distinct labels with zero-based ids and the class count."""
    return profile.class_vocabulary(leaf_manifest(spark, tables_dir))


CLASS_VOCABULARY_SQL = f"""WITH {MANIFEST_CTE},
labels AS (SELECT DISTINCT label FROM manifest)
SELECT label, CAST(row_number() OVER (ORDER BY label) - 1 AS INTEGER) AS label_id,
       CAST(count(*) OVER () AS INTEGER) AS n_classes
FROM labels"""


def class_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest and smallest class, ties to the first label by code point."""
    return profile.class_extremes(leaf_manifest(spark, tables_dir))


CLASS_EXTREMES_SQL = f"""WITH {MANIFEST_CTE},
counts AS (SELECT label, count(*) AS n FROM manifest GROUP BY label),
big AS (SELECT label, n FROM counts ORDER BY n DESC, label LIMIT 1),
small AS (SELECT label, n FROM counts ORDER BY n, label LIMIT 1)
SELECT big.label AS largest_label, big.n AS largest_n, small.label AS smallest_label, small.n AS smallest_n
FROM big, small"""


def class_deficits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per class, rows missing to reach 200, and their total."""
    return profile.class_deficits(leaf_manifest(spark, tables_dir), target=200)


CLASS_DEFICITS_SQL = f"""WITH {MANIFEST_CTE},
counts AS (SELECT label, count(*) AS n FROM manifest GROUP BY label)
SELECT label, n, greatest(0, 200 - n) AS deficit, sum(greatest(0, 200 - n)) OVER () AS total_deficit
FROM counts"""


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each manifest row's split in an exact stratified 90/5/5 split."""
    split = splits.stratified_split(leaf_manifest(spark, tables_dir), 0.9, 0.5, seed=12)
    return split.select("sample_id", "label", "split")


def _quota_sql(src: str, n: str, num: int, den: int, out: str) -> str:
    return f"""SELECT *, base + CASE WHEN row_number() OVER (ORDER BY rem DESC, label) <= missing
                             THEN 1 ELSE 0 END AS {out}
  FROM (SELECT *, ({num} * sum({n}) OVER ()) // {den} - sum(base) OVER () AS missing
        FROM (SELECT *, ({num} * {n}) // {den} AS base, ({num} * {n}) % {den} AS rem FROM {src}))"""


STRATIFIED_SPLIT_CTE = f"""{MANIFEST_CTE},
counts AS (SELECT label, count(*) AS n FROM manifest GROUP BY label),
cut1 AS ({_quota_sql('counts', 'n', 9, 10, 'q_train')}),
left1 AS (SELECT label, q_train, n - q_train AS m FROM cut1),
cut2 AS ({_quota_sql('left1', 'm', 1, 2, 'q_valid')}),
ranked AS (
  SELECT sample_id, label,
         row_number() OVER (PARTITION BY label
                            ORDER BY md5(concat_ws(':', '12', 'stratified', sample_id)), sample_id) AS r
  FROM manifest
),
split AS (
  SELECT ranked.sample_id, ranked.label,
         CASE WHEN r <= q_train THEN 'train' WHEN r <= q_train + q_valid THEN 'valid' ELSE 'test' END AS split
  FROM ranked JOIN cut2 USING (label)
)"""

STRATIFIED_SPLIT_SQL = f"WITH {STRATIFIED_SPLIT_CTE} SELECT sample_id, label, split FROM split"


def split_class_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts per class and split after the stratified 90/5/5 split, and the
    images to generate to reach 200 training images per class."""
    manifest_df = image_manifest(spark, tables_dir)
    return profile.split_class_report(splits.stratified_quotas(manifest_df, 0.9, 0.5), target=200)


SPLIT_CLASS_REPORT_SQL = f"""WITH {IMAGE_MANIFEST_CTE},
counts AS (SELECT label, count(*) AS n FROM image_manifest GROUP BY label),
cut1 AS ({_quota_sql('counts', 'n', 9, 10, 'q_train')}),
left1 AS (SELECT label, q_train, n - q_train AS m FROM cut1),
cut2 AS ({_quota_sql('left1', 'm', 1, 2, 'q_valid')})
SELECT label, q_train AS n_train, q_valid AS n_valid, m - q_valid AS n_test,
       greatest(0, 200 - q_train) AS n_to_generate
FROM cut2"""


def filter_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest rows whose class does not start with 'G'."""
    kept = manifest.filter_classes(leaf_manifest(spark, tables_dir), include=(), exclude_prefix="G")
    return kept.select("sample_id", "label")


FILTER_CLASSES_SQL = f"WITH {MANIFEST_CTE} SELECT sample_id, label FROM manifest WHERE NOT starts_with(label, 'G')"


def drop_empty_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every file one folder below the root, flagged kept when non-empty."""
    files = one_folder_below(leaf_files(spark, tables_dir), LEAF_ROOT)
    return manifest.drop_empty_files(files).select("sample_id", "label", "length", "kept")


DROP_EMPTY_FILES_SQL = """
SELECT substr(path, 21) AS sample_id, string_split(substr(path, 21), '/')[1] AS label, length,
       length > 0 AS kept
FROM leaf_files
WHERE starts_with(path, 'file:/data/leafbank/') AND len(string_split(substr(path, 21), '/')) = 2
  AND length(string_split(substr(path, 21), '/')[1]) > 0"""


def as_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged feature rows projected to manifest path and label."""
    rows = table(spark, tables_dir, "feature_rows").withColumn(
        "path", F.concat(F.lit(LEAF_ROOT), F.col("sample_id")))
    return manifest.as_manifest(rows, "path", "label")


AS_MANIFEST_SQL = "SELECT 'file:/data/leafbank/' || sample_id AS path, label FROM feature_rows"


def union_manifests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The folder manifest and the typed sheet appended, with each row's origin."""
    scan = leaf_manifest(spark, tables_dir).select("path", "label")
    sheet = table(spark, tables_dir, "sheet_rows").select(F.col("file_path").alias("path"), "label")
    return manifest.union_manifests(scan, sheet, origins=["scan", "sheet"])


UNION_MANIFESTS_SQL = f"""WITH {MANIFEST_CTE}
SELECT path, label, 'scan' AS origin FROM manifest
UNION ALL SELECT file_path, label, 'sheet' FROM sheet_rows"""


def _key_sql(seed, purpose: str, *cols: str) -> str:
    return f"md5(concat_ws(':', '{seed}', '{purpose}', {', '.join(cols)}))"


def random_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each manifest row's split in an exact unstratified 64/16/20 split."""
    out = splits.random_split(leaf_manifest(spark, tables_dir), test=0.2, valid=0.2, seed=0)
    return out.select("sample_id", "label", "split")


RANDOM_SPLIT_SQL = f"""WITH {MANIFEST_CTE},
ranked AS (SELECT sample_id, label, row_number() OVER (ORDER BY {_key_sql(0, 'random_split', 'sample_id')}, sample_id) AS r,
                  count(*) OVER () AS total FROM manifest),
cuts AS (SELECT *, CAST(ceil(total * 0.2) AS BIGINT) AS n_test FROM ranked)
SELECT sample_id, label,
       CASE WHEN r <= n_test THEN 'test' WHEN r <= n_test + ceil((total - n_test) * 0.2) THEN 'valid'
            ELSE 'train' END AS split
FROM cuts"""


def per_class_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each manifest row's split when every class puts a seeded 80 % in train."""
    out = splits.per_class_split(leaf_manifest(spark, tables_dir), train=0.8, seed=0)
    return out.select("sample_id", "label", "split")


PER_CLASS_SPLIT_SQL = f"""WITH {MANIFEST_CTE},
ranked AS (SELECT sample_id, label,
                  row_number() OVER (PARTITION BY label ORDER BY {_key_sql(0, 'per_class', 'sample_id')}, sample_id) AS r,
                  count(*) OVER (PARTITION BY label) AS n FROM manifest)
SELECT sample_id, label, CASE WHEN r <= (n * 4) // 5 THEN 'train' ELSE 'test' END AS split FROM ranked"""


def shuffle_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A seeded permutation of the manifest with each row's new position."""
    return batches.shuffle_rows(leaf_manifest(spark, tables_dir), seed=5).select("sample_id", "label", "rank")


SHUFFLE_ROWS_SQL = f"""WITH {MANIFEST_CTE}
SELECT sample_id, label, row_number() OVER (ORDER BY {_key_sql(5, 'shuffle', 'sample_id')}, sample_id) AS rank
FROM manifest"""


def sample_n(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A seeded sample of exactly 100 manifest rows (or all of them)."""
    return profile.sample_n(leaf_manifest(spark, tables_dir), n=100, seed=123).select("sample_id", "label")


SAMPLE_N_SQL = f"""WITH {MANIFEST_CTE}
SELECT sample_id, label FROM manifest ORDER BY {_key_sql(123, 'sample', 'sample_id')}, sample_id LIMIT 100"""


def assign_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded batches of 16 for epochs 1 and 2, reshuffled per epoch."""
    rows = leaf_manifest(spark, tables_dir).select("sample_id")
    per_epoch = [batches.assign_batches(rows, 16, shuffle=True, seed=7, epoch=e)
                 .select("sample_id", F.lit(e).alias("epoch"), "batch_id") for e in (1, 2)]
    return per_epoch[0].unionByName(per_epoch[1])


ASSIGN_BATCHES_SQL = f"""WITH {MANIFEST_CTE}
SELECT sample_id, e AS epoch,
       CAST((row_number() OVER (PARTITION BY e ORDER BY md5(concat_ws(':', '7', 'batches:' || e, sample_id)),
             sample_id) - 1) // 16 AS BIGINT) AS batch_id
FROM manifest CROSS JOIN (SELECT unnest([1, 2]) AS e)"""


def exact_batch_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch plans of the stratified split's three parts; their sizes follow
    from the per-class quotas, so no row is ranked."""
    q = splits.stratified_quotas(leaf_manifest(spark, tables_dir), 0.9, 0.5)
    sizes = q.agg(F.sum("n_train").alias("train"), F.sum("n_valid").alias("valid"),
                  F.sum(F.col("n") - F.col("n_train") - F.col("n_valid")).alias("test"))
    per_split = sizes.unpivot([], ["train", "valid", "test"], "split", "n")
    return batches.batch_plan_for_sizes(per_split, max_size=80)


EXACT_BATCH_PLAN_SQL = f"""WITH {STRATIFIED_SPLIT_CTE},
split_sizes AS (SELECT split, count(*) AS n FROM split GROUP BY split)
SELECT split, n, CAST(max(d) AS INTEGER) AS batch_size, n // max(d) AS steps
FROM split_sizes CROSS JOIN range(1, 81) AS t(d) WHERE n % d = 0 GROUP BY split, n"""


def encode_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each manifest row's label id and one-hot target."""
    from folia.operators.labels import encode_labels as encode
    return encode(leaf_manifest(spark, tables_dir), one_hot=True).select(
        "sample_id", "label", "label_id", "one_hot")


ENCODE_LABELS_SQL = f"""WITH {MANIFEST_CTE},
vocab AS (SELECT label, CAST(row_number() OVER (ORDER BY label) - 1 AS INTEGER) AS label_id,
                 count(*) OVER () AS k FROM (SELECT DISTINCT label FROM manifest))
SELECT m.sample_id, m.label, v.label_id,
       list_transform(range(v.k), lambda i: CAST(CASE WHEN i = v.label_id THEN 1 ELSE 0 END AS INTEGER)) AS one_hot
FROM manifest m JOIN vocab v USING (label)"""


def labels_from_filenames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels parsed from file names and the paths rebuilt from them."""
    return manifest.labels_from_filenames(leaf_manifest(spark, tables_dir), LEAF_ROOT)


_PARSED_LABEL_SQL = """CASE WHEN position(' (' IN file_name) > 0
     THEN substr(file_name, 1, position(' (' IN file_name) - 1) ELSE file_name END"""

LABELS_FROM_FILENAMES_SQL = f"""WITH {MANIFEST_CTE}
SELECT sample_id, file_name, {_PARSED_LABEL_SQL} AS label,
       'file:/data/leafbank/' || {_PARSED_LABEL_SQL} || '/' || file_name AS rebuilt_path
FROM manifest"""


def validate_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of parsed-label manifest rows kept, missing and without an image extension."""
    parsed = manifest.labels_from_filenames(leaf_manifest(spark, tables_dir), LEAF_ROOT)
    checked = manifest.validate_manifest(parsed, leaf_files(spark, tables_dir))
    return manifest.validation_counts(checked)


_PRESENT_SQL = """present AS (
  SELECT path FROM leaf_files
  WHERE length > 0 AND NOT starts_with(string_split(path, '/')[-1], '_')
    AND NOT starts_with(string_split(path, '/')[-1], '.')
)"""

_IS_IMAGE_SQL = """(contains({n}, '.') AND lower(split_part({n}, '.', -1)) IN ('png', 'jpg', 'jpeg'))"""

VALIDATE_MANIFEST_SQL = f"""WITH {MANIFEST_CTE}, {_PRESENT_SQL},
parsed AS (SELECT sample_id, file_name, 'file:/data/leafbank/' || {_PARSED_LABEL_SQL} || '/' || file_name AS rebuilt_path
           FROM manifest),
checked AS (SELECT CASE WHEN p.path IS NULL THEN 'missing'
                        WHEN NOT {_IS_IMAGE_SQL.format(n='file_name')} THEN 'not_image' END AS reason
            FROM parsed LEFT JOIN present p ON p.path = parsed.rebuilt_path)
SELECT count(*) FILTER (WHERE reason IS NULL) AS n_kept, count(*) FILTER (WHERE reason = 'missing') AS n_missing,
       count(*) FILTER (WHERE reason = 'not_image') AS n_not_image
FROM checked"""


def sheet_manifest_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sheet lines checked against the files: kept lines have a null reason."""
    return manifest.validate_sheet(table(spark, tables_dir, "sheet_rows"), leaf_files(spark, tables_dir),
                                   LEAF_ROOT)


SHEET_MANIFEST_VALIDATION_SQL = f"""WITH {_PRESENT_SQL},
typed AS (
  SELECT row_no, sheet, nullif(trim(label), '') AS label,
         CASE WHEN starts_with(file_path, 'file:///') THEN 'file:/' || url_decode(substr(file_path, 9))
              WHEN starts_with(file_path, 'file:') THEN file_path
              ELSE 'file:/data/leafbank/' || file_path END AS path
  FROM sheet_rows
)
SELECT row_no, t.path, label, sheet,
       CASE WHEN p.path IS NULL THEN 'missing'
            WHEN NOT {_IS_IMAGE_SQL.format(n="string_split(t.path, '/')[-1]")} THEN 'not_image' END AS reason
FROM typed t LEFT JOIN present p ON p.path = t.path"""


def model_vocabulary_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus classes against the catalogue and the model vocabulary, with file counts."""
    return profile.model_vocabulary_check(leaf_manifest(spark, tables_dir), table(spark, tables_dir, "cultivars"))


MODEL_VOCABULARY_CHECK_SQL = f"""WITH {MANIFEST_CTE}, {VOCABULARY_CTE},
files AS (SELECT label, count(*) AS n FROM manifest GROUP BY label)
SELECT coalesce(f.label, c.label) AS label, coalesce(f.n, 0) AS n_files, c.label IS NOT NULL AS in_catalog,
       coalesce(c.in_model, false) AS in_model, v.label_id AS model_id
FROM files f FULL OUTER JOIN cultivars c ON c.label = f.label
LEFT JOIN vocabulary v ON v.label = coalesce(f.label, c.label)"""


def folder_vs_filename_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per folder: rows whose file-name label agrees, agrees up to case and form, or differs."""
    rows = leaf_manifest(spark, tables_dir).withColumnRenamed("label", "folder_label")
    parsed = rows.withColumn("label", F.substring_index("file_name", " (", 1))
    return profile.folder_vs_filename_labels(parsed)


FOLDER_VS_FILENAME_LABELS_SQL = f"""WITH {MANIFEST_CTE},
parsed AS (SELECT label, {_PARSED_LABEL_SQL} AS parsed FROM manifest)
SELECT label, count(*) AS n, count(*) FILTER (WHERE parsed = label) AS agree,
       count(*) FILTER (WHERE parsed <> label AND lower(nfc_normalize(parsed)) = lower(nfc_normalize(label))) AS case_only,
       count(*) FILTER (WHERE parsed <> label AND lower(nfc_normalize(parsed)) <> lower(nfc_normalize(label))) AS other
FROM parsed GROUP BY label"""


def balance_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planned augmented copies topping every class up to 200 rows."""
    from folia.operators.augment import plan_copies
    return plan_copies(leaf_manifest(spark, tables_dir), target=200, seed=2)


BALANCE_CLASSES_SQL = f"""WITH {MANIFEST_CTE},
ranked AS (SELECT sample_id, label,
                  row_number() OVER (PARTITION BY label ORDER BY {_key_sql(2, 'balance', 'sample_id')}, sample_id) AS r,
                  count(*) OVER (PARTITION BY label) AS n FROM manifest),
planned AS (SELECT *, greatest(0, 200 - n) AS d FROM ranked),
copies AS (SELECT sample_id, label, d // n + CASE WHEN r <= d % n THEN 1 ELSE 0 END AS c FROM planned)
SELECT sample_id AS source_id, label, CAST(unnest(range(1, c + 1)) AS INTEGER) AS copy_no
FROM copies WHERE c > 0"""


def split_leakage_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per class and split of the stratified 90/5/5 split: files, and files
    whose exact bytes also occur in another split (a copied photo in both
    training and evaluation inflates the measured accuracy).

    The split is computed on thin rows with a SHA-256 digest of each file;
    digests in more than one split are found by one aggregation, so a file
    copied many times is grouped, never paired."""
    from folia.plans.common import image_files
    files = image_files(spark, tables_dir).select("sample_id", "label", F.sha2("content", 256).alias("digest"))
    split = splits.stratified_split(files, 0.9, 0.5, seed=12)
    leaky = (split.groupBy("digest").agg(F.count_distinct("split").alias("_splits"))
             .filter(F.col("_splits") > 1).select("digest", F.lit(True).alias("_leaks")))
    flagged = split.join(leaky, "digest", "left")
    return flagged.groupBy("label", "split").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.coalesce(F.col("_leaks"), F.lit(False))).alias("leaking_files"))


IMAGE_STRATIFIED_SPLIT_CTE = STRATIFIED_SPLIT_CTE.replace("FROM manifest", "FROM image_manifest").replace(
    MANIFEST_CTE, IMAGE_MANIFEST_CTE, 1)

SPLIT_LEAKAGE_CHECK_SQL = f"""WITH {IMAGE_STRATIFIED_SPLIT_CTE},
digests AS (SELECT substr(path, 21) AS sample_id, sha256(content) AS digest FROM leaf_files),
image_split AS (SELECT s.sample_id, s.label, s.split, d.digest FROM split s JOIN digests d USING (sample_id)),
leaky AS (SELECT digest FROM image_split GROUP BY digest HAVING count(DISTINCT split) > 1)
SELECT label, split, count(*) AS files,
       count(*) FILTER (WHERE digest IN (SELECT digest FROM leaky)) AS leaking_files
FROM image_split GROUP BY label, split"""


def split_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per split of the stratified 90/5/5 split (label null) and per
    split and class, as one rollup."""
    split = splits.stratified_split(leaf_manifest(spark, tables_dir), 0.9, 0.5, seed=12)
    return profile.split_counts(split)


SPLIT_COUNTS_SQL = f"""WITH {STRATIFIED_SPLIT_CTE}
SELECT split, label, count(*) AS n FROM split GROUP BY ROLLUP (split, label) HAVING split IS NOT NULL"""
