"""Clustering jobs over customer features: preparation, k-means segmentation and scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators import clustering as CL
from tillsight.operators.features import customer_features
from tillsight.operators.segments import name_segments
from tillsight.plans.common import AS_OF, clean_tx, snapshot
from tillsight.session import run_dir, store_dir
from tillsight.sources.store import replace_table


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_features(clean_tx(spark, data_dir), AS_OF)


def prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median-filled, log-transformed clustering inputs per customer."""
    return CL.prepare_features(_features(spark, data_dir))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared clustering inputs scaled to mean 0 and population deviation 1."""
    return CL.standardize(CL.prepare_features(_features(spark, data_dir)))


def _points(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    feats = _features(spark, data_dir).cache()
    pts = CL.standardize(CL.prepare_features(feats)).cache()
    return pts, [c for c in pts.columns if c != "customer_id"]


def k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inertia and silhouette of best-of-10 k-means fits for k = 2..10."""
    pts, cols = _points(spark, data_dir)
    return CL.k_sweep(pts, cols)


def choose_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elbow, silhouette and chosen number of segments from the k sweep."""
    pts, cols = _points(spark, data_dir)
    rows = CL.k_sweep(pts, cols).collect()
    e, s, c = CL.choose_k([(r["k"], r["inertia"], r["silhouette"]) for r in rows])
    return spark.createDataFrame([(e, s, c)], "elbow_k int, silhouette_k int, chosen_k int")


def model_path(spark: SparkSession) -> str:
    return store_dir(spark, "segmentation") + "/model"


def kmeans_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment customers by k-means, name the segments, save the model and replace the segment table."""
    feats = _features(spark, data_dir).cache()
    labels, (cols, medians, stats, centres), _ = CL.kmeans_segmentation(feats)
    labels = labels.cache()
    names = {r["segment_id"]: r["segment_name"] for r in name_segments(feats, labels).collect()}
    model = CL.SegmentationModel(centres, medians, stats, names)
    model.save(spark, model_path(spark))
    mapping = F.create_map(*[x for sid, name in sorted(names.items()) for x in (F.lit(sid), F.lit(name))])
    out = labels.select("customer_id", "segment_id", mapping[F.col("segment_id")].alias("segment_name"), F.lit(AS_OF).alias("last_updated"))
    return replace_table(out, store_dir(spark, "segmentation") + "/customer_segments")


def predict_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign customers to the nearest centre of the saved segmentation model.

    The model is the one :func:`kmeans_segmentation` saved; without one the
    job fails.
    """
    return CL.SegmentationModel.load(spark, model_path(spark)).assign(_features(spark, data_dir))


def _stored_labels(spark: SparkSession, data_dir: str):
    pts, cols = _points(spark, data_dir)
    labels = snapshot(spark, data_dir).select("customer_id", F.col("segment_id").alias("cluster"))
    return pts, labels, cols


def silhouette_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean silhouette of the stored segment labels."""
    pts, labels, cols = _stored_labels(spark, data_dir)
    return CL.silhouette(pts, labels, cols)


def calinski_harabasz(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calinski-Harabasz score of the stored segment labels."""
    pts, labels, cols = _stored_labels(spark, data_dir)
    return CL.calinski_harabasz(pts, labels, cols)


def davies_bouldin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Davies-Bouldin index of the stored segment labels."""
    pts, labels, cols = _stored_labels(spark, data_dir)
    return CL.davies_bouldin(pts, labels, cols)


def cluster_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality report of the stored segment labels, also written as JSON."""
    pts, labels, cols = _stored_labels(spark, data_dir)
    report = CL.cluster_report(pts, labels, cols)
    out = run_dir(spark, "cluster-report")
    report.coalesce(1).write.json(out)
    return spark.read.schema(report.schema).json(out)


def dbscan_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Density clusters of customers on standardised features (eps 0.5, five neighbours, noise -1)."""
    from tillsight.operators.density import dbscan

    pts, cols = _points(spark, data_dir)
    return dbscan(pts, cols, 0.5, 5)


def hierarchical_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ward clustering of customers into five clusters (through weighted micro-clusters)."""
    from tillsight.operators.agglomerative import ward_clusters

    pts, cols = _points(spark, data_dir)
    return ward_clusters(pts, cols, 5)


def spectral_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spectral clustering of customers into five clusters on a Gaussian nearest-neighbour graph."""
    from tillsight.operators.agglomerative import spectral_clusters as spectral

    pts, cols = _points(spark, data_dir)
    return spectral(pts, cols, 5)


def consensus_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agreement clustering of k-means (5), Ward (5) and spectral (5) labellings into five clusters."""
    from tillsight.operators.agglomerative import consensus_clusters as consensus
    from tillsight.operators.agglomerative import spectral_clusters as spectral
    from tillsight.operators.agglomerative import ward_clusters

    pts, cols = _points(spark, data_dir)
    centres, _ = CL.multi_kmeans(pts, cols, [5], starts=10)[5]
    km = pts.select("customer_id", CL.nearest_centre(centres, cols).alias("cluster"))
    return consensus([km, ward_clusters(pts, cols, 5), spectral(pts, cols, 5)], 5)


# ---------------------------------------------------------------------------
# SQL statements of the clustering inputs and scores (DuckDB).

def _clustering_cte() -> str:
    from tillsight.plans.common import all_ctes

    return all_ctes() + """
, med AS (SELECT median(total_spent) AS m1, median(avg_transaction_amount) AS m2, median(transaction_count) AS m3,
                 median(avg_monthly_spend) AS m4, median(transaction_frequency) AS m5, median(recency_days) AS m6,
                 median(unique_merchants) AS m7 FROM feats)
, prep AS (
  SELECT customer_id, ln(1 + coalesce(total_spent, m1)) AS total_spent, ln(1 + coalesce(avg_transaction_amount, m2)) AS avg_transaction_amount,
         coalesce(transaction_count, m3)::DOUBLE AS transaction_count, ln(1 + coalesce(avg_monthly_spend, m4)) AS avg_monthly_spend,
         coalesce(transaction_frequency, m5)::DOUBLE AS transaction_frequency, coalesce(recency_days, m6)::DOUBLE AS recency_days,
         coalesce(unique_merchants, m7)::DOUBLE AS unique_merchants
  FROM feats, med
)
, std AS (
  SELECT customer_id,
         CASE WHEN stddev_pop(total_spent) OVER () > 0 THEN (total_spent - avg(total_spent) OVER ()) / stddev_pop(total_spent) OVER () ELSE 0 END AS total_spent,
         CASE WHEN stddev_pop(avg_transaction_amount) OVER () > 0 THEN (avg_transaction_amount - avg(avg_transaction_amount) OVER ()) / stddev_pop(avg_transaction_amount) OVER () ELSE 0 END AS avg_transaction_amount,
         CASE WHEN stddev_pop(transaction_count) OVER () > 0 THEN (transaction_count - avg(transaction_count) OVER ()) / stddev_pop(transaction_count) OVER () ELSE 0 END AS transaction_count,
         CASE WHEN stddev_pop(avg_monthly_spend) OVER () > 0 THEN (avg_monthly_spend - avg(avg_monthly_spend) OVER ()) / stddev_pop(avg_monthly_spend) OVER () ELSE 0 END AS avg_monthly_spend,
         CASE WHEN stddev_pop(transaction_frequency) OVER () > 0 THEN (transaction_frequency - avg(transaction_frequency) OVER ()) / stddev_pop(transaction_frequency) OVER () ELSE 0 END AS transaction_frequency,
         CASE WHEN stddev_pop(recency_days) OVER () > 0 THEN (recency_days - avg(recency_days) OVER ()) / stddev_pop(recency_days) OVER () ELSE 0 END AS recency_days,
         CASE WHEN stddev_pop(unique_merchants) OVER () > 0 THEN (unique_merchants - avg(unique_merchants) OVER ()) / stddev_pop(unique_merchants) OVER () ELSE 0 END AS unique_merchants
  FROM prep
)
, pts AS (SELECT s.*, g.segment_id AS lab FROM std s JOIN segment_snapshot g ON s.customer_id = g.customer_id)
, cen AS (SELECT lab, count(*) AS size, avg(total_spent) AS c1, avg(avg_transaction_amount) AS c2, avg(transaction_count) AS c3,
                 avg(avg_monthly_spend) AS c4, avg(transaction_frequency) AS c5, avg(recency_days) AS c6, avg(unique_merchants) AS c7
          FROM pts GROUP BY lab)
, pd AS (
  SELECT p.*, sqrt((total_spent - c1) ** 2 + (avg_transaction_amount - c2) ** 2 + (transaction_count - c3) ** 2 + (avg_monthly_spend - c4) ** 2
                   + (transaction_frequency - c5) ** 2 + (recency_days - c6) ** 2 + (unique_merchants - c7) ** 2) AS dc
  FROM pts p JOIN cen c ON p.lab = c.lab
)
, pair AS (
  SELECT a.customer_id, a.lab AS la, b.lab AS lb,
         sqrt((a.total_spent - b.total_spent) ** 2 + (a.avg_transaction_amount - b.avg_transaction_amount) ** 2
              + (a.transaction_count - b.transaction_count) ** 2 + (a.avg_monthly_spend - b.avg_monthly_spend) ** 2
              + (a.transaction_frequency - b.transaction_frequency) ** 2 + (a.recency_days - b.recency_days) ** 2
              + (a.unique_merchants - b.unique_merchants) ** 2) AS dist
  FROM pts a JOIN pts b ON a.customer_id <> b.customer_id
)
, per AS (SELECT customer_id, la, lb, avg(dist) AS md FROM pair GROUP BY 1, 2, 3)
, sab AS (SELECT customer_id, max(CASE WHEN la = lb THEN md END) AS a, min(CASE WHEN la <> lb THEN md END) AS b FROM per GROUP BY 1)
, sil AS (
  SELECT CASE WHEN (SELECT count(*) FROM cen) < 2 OR (SELECT count(*) FROM cen) >= (SELECT count(*) FROM pts) THEN NULL
              ELSE avg(CASE WHEN a IS NULL THEN 0 WHEN greatest(a, b) > 0 THEN (b - a) / greatest(a, b) ELSE 0 END) END AS silhouette
  FROM sab
)
, ch AS (
  SELECT CASE WHEN k < 2 OR n = k THEN NULL WHEN within = 0 THEN 1.0 ELSE (between / (k - 1)) / (within / (n - k)) END AS score, n, k
  FROM (SELECT (SELECT count(*) FROM pts) AS n, (SELECT count(*) FROM cen) AS k, (SELECT sum(dc * dc) FROM pd) AS within,
               (SELECT sum(size * ((c1 - m1) ** 2 + (c2 - m2) ** 2 + (c3 - m3) ** 2 + (c4 - m4) ** 2 + (c5 - m5) ** 2 + (c6 - m6) ** 2 + (c7 - m7) ** 2))
                FROM cen, (SELECT avg(total_spent) AS m1, avg(avg_transaction_amount) AS m2, avg(transaction_count) AS m3,
                                  avg(avg_monthly_spend) AS m4, avg(transaction_frequency) AS m5, avg(recency_days) AS m6,
                                  avg(unique_merchants) AS m7 FROM pts)) AS between)
)
, sc AS (SELECT lab, avg(dc) AS s FROM pd GROUP BY lab)
, db AS (
  SELECT CASE WHEN (SELECT count(*) FROM cen) >= 2 THEN avg(r) END AS score FROM (
    SELECT x.lab, max(CASE WHEN d > 0 THEN (sx + sy) / d ELSE 0 END) AS r FROM (
      SELECT x.lab, sx.s AS sx, sy.s AS sy,
             sqrt((x.c1 - y.c1) ** 2 + (x.c2 - y.c2) ** 2 + (x.c3 - y.c3) ** 2 + (x.c4 - y.c4) ** 2 + (x.c5 - y.c5) ** 2
                  + (x.c6 - y.c6) ** 2 + (x.c7 - y.c7) ** 2) AS d
      FROM cen x JOIN cen y ON x.lab <> y.lab JOIN sc sx ON sx.lab = x.lab JOIN sc sy ON sy.lab = y.lab
    ) x GROUP BY x.lab
  )
)"""


_FEATURE_COLUMNS = "customer_id, total_spent, avg_transaction_amount, transaction_count, avg_monthly_spend, transaction_frequency, recency_days, unique_merchants"
PREPARE_FEATURES_SQL = _clustering_cte() + f"\nSELECT {_FEATURE_COLUMNS} FROM prep"
STANDARDIZE_FEATURES_SQL = _clustering_cte() + f"\nSELECT {_FEATURE_COLUMNS} FROM std"
SILHOUETTE_SCORE_SQL = _clustering_cte() + "\nSELECT silhouette, (SELECT count(*) FROM pts) AS points, (SELECT count(*) FROM cen) AS clusters FROM sil"
CALINSKI_HARABASZ_SQL = _clustering_cte() + "\nSELECT score, n AS points, k AS clusters FROM ch"
DAVIES_BOULDIN_SQL = _clustering_cte() + "\nSELECT score, (SELECT count(*) FROM pts) AS points, (SELECT count(*) FROM cen) AS clusters FROM db"
CLUSTER_REPORT_SQL = _clustering_cte() + """
SELECT (SELECT count(*) FROM cen) AS clusters, (SELECT sum(dc * dc) FROM pd) AS inertia, sil.silhouette,
       ch.score AS calinski_harabasz, db.score AS davies_bouldin,
       CASE WHEN sil.silhouette > 0.7 THEN 'Excellent' WHEN sil.silhouette > 0.5 THEN 'Good' WHEN sil.silhouette > 0.3 THEN 'Fair' ELSE 'Poor' END AS grade
FROM sil, ch, db"""
