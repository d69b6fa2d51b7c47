"""Evaluation of a scored table: threshold metrics, curves and drift.

Every operator takes a DataFrame with a 0/1 ``label`` and a double
``score`` (and optional group columns), so a model's probabilities and a
fixed stand-in score go through the same code. The curve operators share
one score histogram (positives and negatives per distinct score) and get
their cumulative counts from the two-level prefix sum in ``ordered``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from venturelens.functions.columns import round_half_away
from venturelens.functions.periods import (DEFAULT_PERIOD_YEARS, membership,
                                           period_thirds)
from venturelens.operators.ordered import running_counts, value_at_rank
from venturelens.session import use_utc
from venturelens.sources.tables import read_table

THRESHOLD = 0.5
F1_EPSILON = 1e-10


def stand_in_score() -> Column:
    """A fixed score of the modelling table, for checking the evaluators.

    round(0.08 * founderCount + 0.25 * has_executive_experience
    + 0.5 * topic_prob_3, 2), rounded half away from zero.
    """
    raw = (F.lit(0.08) * F.col("founderCount")
           + F.lit(0.25) * F.col("has_executive_experience")
           + F.lit(0.5) * F.col("topic_prob_3"))
    return round_half_away(raw, 2)


def scored_rows(features: DataFrame, score: Column | None = None,
                keep: list[str] | None = None) -> DataFrame:
    """Rows with a non-null label and a non-null, non-NaN score."""
    s = stand_in_score() if score is None else score
    cols = ["row_id"] + [c for c in (keep or []) if c != "row_id"]
    out = features.select(*cols, F.col("success").cast("int").alias("label"),
                          s.cast("double").alias("score"))
    return out.where(F.col("label").isNotNull() & F.col("score").isNotNull()
                     & ~F.isnan("score"))


def read_scored(spark: SparkSession, data_dir: str,
                keep: list[str] | None = None) -> DataFrame:
    use_utc(spark)
    return scored_rows(read_table(spark, data_dir, "company_features"), keep=keep)


def _keyed(df: DataFrame, groups: list[str] | None) -> tuple[list[str], DataFrame]:
    """Group columns for a per-group join; a constant key when ungrouped,
    so that joining a per-group summary back stays an equi-join."""
    if groups:
        return list(groups), df
    return ["_all"], df.withColumn("_all", F.lit(0))


def _unkeyed(df: DataFrame, groups: list[str] | None) -> DataFrame:
    return df if groups else df.drop("_all")


def _ratio(num: Column, den: Column) -> Column:
    """num / den, 0 when den is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den)


def _f1(p: Column, r: Column) -> Column:
    return F.when((p + r) == 0, F.lit(0.0)).otherwise(2 * p * r / (p + r))


def threshold_counts(scored: DataFrame, groups: list[str] | None = None,
                     threshold: float = THRESHOLD) -> DataFrame:
    """tp, fp, fn, tn per group, predicting 1 when score > threshold."""
    pred = F.col("score") > F.lit(threshold)
    pos = F.col("label") == 1
    return scored.groupBy(*(groups or [])).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(pos).alias("positives"),
        F.count_if(pos & pred).alias("tp"),
        F.count_if(~pos & pred).alias("fp"),
        F.count_if(pos & ~pred).alias("fn"),
        F.count_if(~pos & ~pred).alias("tn"))


def with_rates(counts: DataFrame) -> DataFrame:
    """Accuracy, precision, recall and F1; a zero denominator gives 0."""
    precision = _ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = _ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    return (counts
            .withColumn("accuracy", _ratio(F.col("tp") + F.col("tn"), F.col("rows")))
            .withColumn("precision", precision)
            .withColumn("recall", recall)
            .withColumn("f1", _f1(F.col("precision"), F.col("recall"))))


def binary_metrics_of(scored: DataFrame, groups: list[str] | None = None,
                      threshold: float = THRESHOLD) -> DataFrame:
    g = list(groups or [])
    return with_rates(threshold_counts(scored, g, threshold)).select(
        *g, "rows", "tp", "fp", "fn", "tn", "accuracy", "precision", "recall", "f1")


def confusion_matrix_of(scored: DataFrame, groups: list[str] | None = None,
                        threshold: float = THRESHOLD) -> DataFrame:
    """Four cells per group, empty cells included; rows are the true label."""
    g = list(groups or [])
    counts = threshold_counts(scored, g, threshold)
    cells = F.expr("stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) "
                   "as (actual, predicted, n)")
    return counts.select(*g, cells).select(
        *g, F.col("actual").cast("int"), F.col("predicted").cast("int"),
        F.col("n").cast("long"))


def classification_report_of(scored: DataFrame,
                             threshold: float = THRESHOLD) -> DataFrame:
    c = threshold_counts(scored, [], threshold)
    tp, fp, fn, tn = F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn")
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    s1, s0 = tp + fn, tn + fp
    c = c.select(p1.alias("p1"), r1.alias("r1"), p0.alias("p0"), r0.alias("r0"),
                 s1.alias("s1"), s0.alias("s0"), F.col("rows"))
    c = c.withColumn("f1_1", _f1(F.col("p1"), F.col("r1"))).withColumn(
        "f1_0", _f1(F.col("p0"), F.col("r0")))

    def wavg(a: str, b: str) -> Column:
        return _ratio(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"), F.col("rows"))

    def entry(label: str, p: Column, r: Column, f: Column, n: Column) -> Column:
        return F.struct(F.lit(label).alias("class_label"), p.alias("precision"),
                        r.alias("recall"), f.alias("f1"), n.alias("support"))

    rows = F.array(
        entry("0", F.col("p0"), F.col("r0"), F.col("f1_0"), F.col("s0")),
        entry("1", F.col("p1"), F.col("r1"), F.col("f1_1"), F.col("s1")),
        entry("macro avg", (F.col("p0") + F.col("p1")) / 2,
              (F.col("r0") + F.col("r1")) / 2, (F.col("f1_0") + F.col("f1_1")) / 2,
              F.col("rows")),
        entry("weighted avg", wavg("p0", "p1"), wavg("r0", "r1"),
              wavg("f1_0", "f1_1"), F.col("rows")))
    return c.select(F.inline(rows)).select(
        "class_label", F.col("precision").cast("double"),
        F.col("recall").cast("double"), F.col("f1").cast("double"),
        F.col("support").cast("long"))


def score_histogram(scored: DataFrame, groups: list[str] | None = None,
                    n_buckets: int | None = None,
                    bounds: list[float] | None = None) -> DataFrame:
    """Positives and negatives per (groups, distinct score), with running
    counts from the highest score down: ``cum_pos`` and ``cum_neg`` count
    rows scored at or above the score, ``total_pos`` and ``total_neg`` the
    group totals.

    ``bounds``, ascending score cut points shared by all groups, replace the
    per-group quantile pass that sizes the prefix-sum buckets; any cut
    points give exact counts, good ones only balance the buckets."""
    g = list(groups or [])
    hist = scored.groupBy(*g, "score").agg(
        F.count_if(F.col("label") == 1).alias("pos"),
        F.count_if(F.col("label") != 1).alias("neg"))
    bucket = None
    if bounds is not None:
        cuts = F.array(*[F.lit(float(b)) for b in bounds])
        bucket = F.size(F.filter(cuts, lambda b: b < F.col("score")))
    return running_counts(hist, g, "score", ["pos", "neg"], descending=True,
                          n_buckets=n_buckets, bucket=bucket)


def score_bounds(scored: DataFrame, n_buckets: int) -> list[float]:
    """Distinct approximate quantiles of ``score``: cut points that split a
    score column, or any column scored alike, into about ``n_buckets``
    even buckets."""
    fractions = [i / n_buckets for i in range(1, n_buckets)]
    row = scored.agg(F.percentile_approx("score", fractions, 10000).alias("q")).first()
    return sorted({float(q) for q in (row["q"] or [])})


def roc_auc_of(scored: DataFrame, groups: list[str] | None = None,
               n_buckets: int | None = None,
               bounds: list[float] | None = None) -> DataFrame:
    """Exact ROC AUC with ties counting half; NULL for a one-class group.
    ``n_buckets`` skips sizing the prefix-sum buckets from a count;
    ``bounds`` (see ``score_histogram``) also skips the quantile pass."""
    g = list(groups or [])
    h = score_histogram(scored, g, n_buckets, bounds)
    neg_below = F.col("total_neg") - F.col("cum_neg")
    pairs = F.col("pos") * (2 * neg_below + F.col("neg"))
    agg = h.groupBy(*g).agg(
        F.coalesce(F.sum("pos"), F.lit(0)).alias("positives"),
        F.coalesce(F.sum("neg"), F.lit(0)).alias("negatives"),
        F.sum(pairs).alias("_twice_pairs"))
    auc = F.when((F.col("positives") == 0) | (F.col("negatives") == 0), F.lit(None)) \
        .otherwise(F.col("_twice_pairs").cast("double")
                   / (2.0 * F.col("positives") * F.col("negatives")))
    return agg.select(*g, F.col("positives").cast("long"),
                      F.col("negatives").cast("long"), auc.cast("double").alias("auc"))


def roc_curve_of(scored: DataFrame, groups: list[str] | None = None) -> DataFrame:
    g = list(groups or [])
    h = score_histogram(scored, g)
    return h.select(
        *g, F.col("score").alias("threshold"),
        F.col("cum_pos").cast("long").alias("tp"),
        F.col("cum_neg").cast("long").alias("fp"),
        F.try_divide(F.col("cum_pos").cast("double"), F.col("total_pos")).alias("tpr"),
        F.try_divide(F.col("cum_neg").cast("double"), F.col("total_neg")).alias("fpr"))


def _pr_points(scored: DataFrame, groups: list[str]) -> DataFrame:
    h = score_histogram(scored, groups)
    return h.select(
        *groups, F.col("score").alias("threshold"),
        (F.col("cum_pos").cast("double") / (F.col("cum_pos") + F.col("cum_neg")))
        .alias("precision"),
        F.try_divide(F.col("cum_pos").cast("double"), F.col("total_pos")).alias("recall"),
        F.col("total_pos"), F.col("total_neg"))


def pr_curve_of(scored: DataFrame, groups: list[str] | None = None) -> DataFrame:
    """Precision and recall at score >= t, the end point (NULL threshold,
    precision 1, recall 0), the base rate and the plain mean precision."""
    g, scored = _keyed(scored, groups)
    pts = _pr_points(scored, g)
    totals = pts.groupBy(*g).agg(
        F.first("total_pos").alias("P"), F.first("total_neg").alias("N"),
        F.sum("precision").alias("_psum"), F.count(F.lit(1)).alias("_k"))
    end = totals.select(*g, F.lit(None).cast("double").alias("threshold"),
                        F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall"))
    curve = pts.select(*g, "threshold", "precision", "recall").unionByName(end)
    summary = totals.select(
        *g, (F.col("P").cast("double") / (F.col("P") + F.col("N"))).alias("base_rate"),
        ((F.col("_psum") + 1.0) / (F.col("_k") + 1)).alias("mean_precision"))
    return _unkeyed(curve.join(F.broadcast(summary), g), groups)


def threshold_sweep_of(scored: DataFrame, groups: list[str] | None = None) -> DataFrame:
    """Precision, recall and F1 (with a 1e-10 guard) at every distinct score,
    with ``is_best`` on the greatest F1, ties to the lowest threshold."""
    g, scored = _keyed(scored, groups)
    pts = _pr_points(scored, g)
    f1 = (2 * F.col("precision") * F.col("recall")
          / (F.col("precision") + F.col("recall") + F.lit(F1_EPSILON)))
    pts = pts.withColumn("f1", f1)
    key = F.struct(F.coalesce(F.col("f1"), F.lit(-1.0)), -F.col("threshold"))
    best = pts.groupBy(*g).agg(F.max_by("threshold", key).alias("_best_t"))
    out = pts.join(F.broadcast(best), g).select(
        *g, "threshold", "precision", "recall", "f1",
        (F.col("threshold") == F.col("_best_t")).alias("is_best"))
    return _unkeyed(out, groups)


def best_threshold_of(scored: DataFrame, groups: list[str] | None = None) -> DataFrame:
    g = list(groups or [])
    return threshold_sweep_of(scored, g).where("is_best").drop("is_best")


def period_metrics_of(scored: DataFrame, years: list[int] | None = None,
                      threshold: float = THRESHOLD) -> DataFrame:
    """Metrics per founding period: counts, rates and ROC AUC.

    ``scored`` must carry ``founded_year``. Periods are the thirds of the
    configured years; rows of other years are left out.
    """
    cuts = period_thirds(years or DEFAULT_PERIOD_YEARS)
    if cuts is None:
        return scored.sparkSession.createDataFrame(
            [], "period string, rows bigint, positives bigint, tp bigint, fp bigint, "
                "accuracy double, precision double, recall double, f1 double, auc double")
    sliced = (scored.withColumn("period", membership("founded_year", cuts))
              .where(F.col("period").isNotNull()))
    sliced = sliced.select("period", "label", "score")
    rates = with_rates(threshold_counts(sliced, ["period"], threshold))
    auc = roc_auc_of(sliced, ["period"]).select("period", "auc")
    return rates.join(auc, "period").select(
        "period", "rows", "positives", "tp", "fp", "accuracy", "precision",
        "recall", "f1", "auc")


def metrics_long_of(period_metrics: DataFrame) -> DataFrame:
    long = period_metrics.unpivot(
        ["period", "rows"], ["accuracy", "precision", "recall", "f1", "auc"],
        "metric", "value")
    return long.select("period", "metric", F.col("value").cast("double"),
                       F.col("rows").alias("n_rows"))


def exemplar_rows_of(scored: DataFrame) -> DataFrame:
    """Lowest, middle (index n // 2) and highest rows by (score, row_id).

    The middle score comes from the running counts of the score histogram;
    the row within that score from a radix select on row_id, so no task
    sees more than one histogram bucket.
    """
    spark = scored.sparkSession
    n = scored.count()
    schema = "kind string, row_id bigint, score double"
    if n == 0:
        return spark.createDataFrame([], schema)
    key = F.struct("score", "row_id")
    ends = scored.agg(F.min_by("row_id", key).alias("lo_id"), F.min("score").alias("lo_s"),
                      F.max_by("row_id", key).alias("hi_id"), F.max("score").alias("hi_s"))
    mid = n // 2
    hist = scored.groupBy("score").agg(F.count(F.lit(1)).alias("cnt"))
    cum = running_counts(hist, [], "score", ["cnt"], descending=False)
    hit = (cum.where((F.col("cum_cnt") > mid) & (F.col("cum_cnt") - F.col("cnt") <= mid))
           .select("score", (F.col("cum_cnt") - F.col("cnt")).alias("below")).first())
    mid_score, below = float(hit["score"]), int(hit["below"])
    mid_id = value_at_rank(scored.where(F.col("score") == F.lit(mid_score)),
                           "row_id", mid - below)
    middle = spark.createDataFrame([("middle", mid_id, mid_score)], schema)
    lows = ends.select(F.lit("lowest").alias("kind"), F.col("lo_id").alias("row_id"),
                       F.col("lo_s").alias("score"))
    highs = ends.select(F.lit("highest").alias("kind"), F.col("hi_id").alias("row_id"),
                        F.col("hi_s").alias("score"))
    return lows.unionByName(middle).unionByName(highs)


# Jobs over the modelling table with the stand-in score.

def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return binary_metrics_of(read_scored(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return confusion_matrix_of(read_scored(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return classification_report_of(read_scored(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return roc_auc_of(read_scored(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return roc_curve_of(read_scored(spark, data_dir))


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr_curve_of(read_scored(spark, data_dir))


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return best_threshold_of(read_scored(spark, data_dir))


def recent_threshold_sweep(spark: SparkSession, data_dir: str,
                           years: list[int] | None = None) -> DataFrame:
    recent = period_thirds(years or DEFAULT_PERIOD_YEARS)["recent"]
    scored = read_scored(spark, data_dir, keep=["founded_year"])
    return threshold_sweep_of(scored.where(F.col("founded_year").isin(recent)))


def period_metrics(spark: SparkSession, data_dir: str,
                   years: list[int] | None = None) -> DataFrame:
    return period_metrics_of(read_scored(spark, data_dir, keep=["founded_year"]), years)


def metrics_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics_long_of(period_metrics(spark, data_dir))


def exemplar_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return exemplar_rows_of(read_scored(spark, data_dir))


# Reference SQL (DuckDB) stating what the jobs above return.

_STAND_IN_SQL = """round(0.08::DOUBLE * founderCount
      + 0.25::DOUBLE * has_executive_experience + 0.5::DOUBLE * topic_prob_3, 2)"""

SCORED_ROWS_SQL = f"""
SELECT row_id, founded_year, CAST(success AS INTEGER) AS label, {_STAND_IN_SQL} AS score
FROM company_features
WHERE success IS NOT NULL AND {_STAND_IN_SQL} IS NOT NULL AND NOT isnan({_STAND_IN_SQL})
"""

RECENT_SCORED_ROWS_SQL = SCORED_ROWS_SQL + " AND founded_year BETWEEN 2019 AND 2022"

_COUNTS = """
count(*) AS rows,
count(*) FILTER (WHERE label = 1) AS positives,
count(*) FILTER (WHERE label = 1 AND score > 0.5) AS tp,
count(*) FILTER (WHERE label <> 1 AND score > 0.5) AS fp,
count(*) FILTER (WHERE label = 1 AND NOT score > 0.5) AS fn,
count(*) FILTER (WHERE label <> 1 AND NOT score > 0.5) AS tn
"""

_RATES = """
CASE WHEN rows = 0 THEN 0.0 ELSE (tp + tn)::DOUBLE / rows END AS accuracy,
CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fp) END AS precision,
CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fn) END AS recall
"""

_F1 = "CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END"

BINARY_METRICS_SQL = f"""
WITH s AS ({SCORED_ROWS_SQL}), c AS (SELECT {_COUNTS} FROM s),
r AS (SELECT *, {_RATES} FROM c)
SELECT rows, tp, fp, fn, tn, accuracy, precision, recall, {_F1} AS f1 FROM r
"""

CONFUSION_MATRIX_SQL = f"""
WITH s AS ({SCORED_ROWS_SQL}), c AS (SELECT {_COUNTS} FROM s)
SELECT 0 AS actual, 0 AS predicted, tn AS n FROM c
UNION ALL SELECT 0, 1, fp FROM c
UNION ALL SELECT 1, 0, fn FROM c
UNION ALL SELECT 1, 1, tp FROM c
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH s AS ({SCORED_ROWS_SQL}), c AS (SELECT {_COUNTS} FROM s),
m AS (
  SELECT rows,
    CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fp) END AS p1,
    CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fn) END AS r1,
    CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn::DOUBLE / (tn + fn) END AS p0,
    CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn::DOUBLE / (tn + fp) END AS r0,
    tp + fn AS s1, tn + fp AS s0
  FROM c),
f AS (
  SELECT *,
    CASE WHEN p1 + r1 = 0 THEN 0.0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1_1,
    CASE WHEN p0 + r0 = 0 THEN 0.0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f1_0
  FROM m)
SELECT '0' AS class_label, p0 AS precision, r0 AS recall, f1_0 AS f1, s0 AS support FROM f
UNION ALL SELECT '1', p1, r1, f1_1, s1 FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, rows FROM f
UNION ALL SELECT 'weighted avg',
  CASE WHEN rows = 0 THEN 0.0 ELSE (p0 * s0 + p1 * s1) / rows END,
  CASE WHEN rows = 0 THEN 0.0 ELSE (r0 * s0 + r1 * s1) / rows END,
  CASE WHEN rows = 0 THEN 0.0 ELSE (f1_0 * s0 + f1_1 * s1) / rows END, rows FROM f
"""

_HISTOGRAM = """
h AS (SELECT score, count(*) FILTER (WHERE label = 1) AS pos,
             count(*) FILTER (WHERE label <> 1) AS neg FROM s GROUP BY score),
c AS (SELECT score, pos, neg,
             sum(pos) OVER (ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS tp,
             sum(neg) OVER (ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS fp,
             sum(pos) OVER () AS P, sum(neg) OVER () AS N
      FROM h)
"""

ROC_AUC_SQL = f"""
WITH s AS ({SCORED_ROWS_SQL}), {_HISTOGRAM}
SELECT CAST(coalesce(sum(pos), 0) AS BIGINT) AS positives,
       CAST(coalesce(sum(neg), 0) AS BIGINT) AS negatives,
       CASE WHEN coalesce(sum(pos), 0) = 0 OR coalesce(sum(neg), 0) = 0 THEN NULL
            ELSE sum(pos * (2 * (N - fp) + neg))::DOUBLE / (2.0 * sum(pos) * sum(neg)) END AS auc
FROM c
"""

ROC_CURVE_SQL = f"""
WITH s AS ({SCORED_ROWS_SQL}), {_HISTOGRAM}
SELECT score AS threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp,
       CASE WHEN P = 0 THEN NULL ELSE tp::DOUBLE / P END AS tpr,
       CASE WHEN N = 0 THEN NULL ELSE fp::DOUBLE / N END AS fpr
FROM c
"""

_PR_POINTS = f"""
s AS ({SCORED_ROWS_SQL}), {_HISTOGRAM},
p AS (SELECT score AS threshold, tp::DOUBLE / (tp + fp) AS precision,
             CASE WHEN P = 0 THEN NULL ELSE tp::DOUBLE / P END AS recall, P, N FROM c)
"""

PR_CURVE_SQL = f"""
WITH {_PR_POINTS},
curve AS (SELECT threshold, precision, recall FROM p
          UNION ALL SELECT NULL, 1.0, 0.0),
t AS (SELECT (SELECT sum(pos) FROM h)::DOUBLE / (SELECT count(*) FROM s) AS base_rate,
             (SELECT avg(precision) FROM curve) AS mean_precision)
SELECT threshold, precision, recall, base_rate, mean_precision FROM curve, t
"""

THRESHOLD_SWEEP_SQL = """
f AS (SELECT threshold, precision, recall,
             2 * precision * recall / (precision + recall + 1e-10) AS f1 FROM p),
b AS (SELECT threshold AS best_t FROM f
      ORDER BY coalesce(f1, -1.0) DESC, threshold ASC LIMIT 1)
"""

BEST_THRESHOLD_SQL = f"""
WITH {_PR_POINTS}, {THRESHOLD_SWEEP_SQL}
SELECT f.threshold, f.precision, f.recall, f.f1 FROM f JOIN b ON f.threshold = b.best_t
"""

RECENT_THRESHOLD_SWEEP_SQL = f"""
WITH {_PR_POINTS.replace(SCORED_ROWS_SQL, RECENT_SCORED_ROWS_SQL)}, {THRESHOLD_SWEEP_SQL}
SELECT f.threshold, f.precision, f.recall, f.f1, f.threshold = b.best_t AS is_best
FROM f, b
"""

PERIOD_METRICS_SQL = f"""
WITH s0 AS ({SCORED_ROWS_SQL}),
s AS (SELECT CASE WHEN founded_year BETWEEN 2012 AND 2014 THEN 'early'
                  WHEN founded_year BETWEEN 2015 AND 2018 THEN 'mid'
                  WHEN founded_year BETWEEN 2019 AND 2022 THEN 'recent' END AS period,
             label, score FROM s0),
sp AS (SELECT * FROM s WHERE period IS NOT NULL),
c AS (SELECT period, {_COUNTS} FROM sp GROUP BY period),
r AS (SELECT *, {_RATES} FROM c),
h AS (SELECT period, score, count(*) FILTER (WHERE label = 1) AS pos,
             count(*) FILTER (WHERE label <> 1) AS neg FROM sp GROUP BY period, score),
hc AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY period ORDER BY score
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below FROM h),
a AS (SELECT period,
             CASE WHEN sum(pos) = 0 OR sum(neg) = 0 THEN NULL
                  ELSE sum(pos * (2 * neg_below + neg))::DOUBLE / (2.0 * sum(pos) * sum(neg))
             END AS auc
      FROM hc GROUP BY period)
SELECT r.period, rows, positives, tp, fp, accuracy, precision, recall, {_F1} AS f1, a.auc
FROM r JOIN a ON r.period = a.period
"""

METRICS_LONG_SQL = f"""
WITH pm AS ({PERIOD_METRICS_SQL})
SELECT period, 'accuracy' AS metric, accuracy AS value, rows AS n_rows FROM pm
UNION ALL SELECT period, 'precision', precision, rows FROM pm
UNION ALL SELECT period, 'recall', recall, rows FROM pm
UNION ALL SELECT period, 'f1', f1, rows FROM pm
UNION ALL SELECT period, 'auc', auc, rows FROM pm
"""

EXEMPLAR_ROWS_SQL = f"""
WITH s AS ({SCORED_ROWS_SQL}),
o AS (SELECT row_id, score, row_number() OVER (ORDER BY score, row_id) - 1 AS idx,
             count(*) OVER () AS n FROM s)
SELECT 'lowest' AS kind, row_id, score FROM o WHERE idx = 0
UNION ALL SELECT 'middle', row_id, score FROM o WHERE idx = n // 2
UNION ALL SELECT 'highest', row_id, score FROM o WHERE idx = n - 1
"""
