"""Preparation of the wide modelling table.

One row per company with the 0/1 ``success`` label, ``founded_year`` and
numeric features. Columns take their roles by name (feature groups), rows
are split by founding year or by a seeded draw, and features are cleaned,
coded, scaled and assembled for MLlib. Every split and draw depends only on
the row's ``row_id`` and a seed, never on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venturelens.functions.columns import is_missing, seeded_hash, seeded_unit
from venturelens.functions.periods import (DEFAULT_PERIOD_YEARS, SPLIT_SCHEMES,
                                           membership, period_thirds, time_period_code)
from venturelens.operators.ordered import bucket_count, running_counts
from venturelens.session import use_utc
from venturelens.sources.csv_files import read_feature_csv, write_csv
from venturelens.sources.tables import read_table, store_dir

TARGET = "success"
IDENTIFIERS = ["row_id", "company_id"]
YEAR = "founded_year"

# Feature groups: one list of exact names, the others by case-sensitive
# substring, so velocity and real_estate_index fall in location.
TEAM_COLUMNS = ["founderCount", "has_previous_startups_total", "has_board_experience",
                "has_executive_experience", "has_advising_experience",
                "has_business_education"]
GROUP_SUBSTRINGS = {
    "econ_vc": ["gdp", "consumer", "treasury", "vc_"],
    "temporal": ["founded", "company_age", "days_since"],
    "location": ["city", "state"],
    "lda_topics": ["topic_prob_"],
}
NAMED_GROUPS = ["team_competency", "econ_vc", "temporal", "location", "lda_topics"]

# Ablation sets: the groups each one leaves out.
ABLATIONS = {
    "all": [],
    "no_econ": ["econ_vc"],
    "team_only": ["temporal", "location", "econ_vc", "lda_topics"],
    "team_topics": ["temporal", "location", "econ_vc"],
    "core": ["econ_vc", "temporal"],
}

# Features multiplied by the period code.
INTERACTION_FEATURES = ["founderCount", "has_previous_startups_total",
                        "has_executive_experience", "topic_prob_0", "topic_prob_1",
                        "topic_prob_2", "topic_prob_3", "topic_prob_4"]

SPLIT_PROBABILITIES = [("train", 0.8), ("val", 0.1), ("test", 0.1)]


# Column roles.

def candidates(columns: list[str], target: str = TARGET) -> list[str]:
    return [c for c in columns if c != target and c not in IDENTIFIERS]


def feature_groups_of(columns: list[str], target: str = TARGET) -> dict[str, list[str]]:
    """Group name to member columns in schema order; groups may overlap."""
    cands = candidates(columns, target)
    groups = {"team_competency": [c for c in cands if c in TEAM_COLUMNS]}
    for name, parts in GROUP_SUBSTRINGS.items():
        groups[name] = [c for c in cands if any(p in c for p in parts)]
    groups["all"] = cands
    return groups


def select_features_of(columns: list[str], exclude: list[str] | None = None,
                       include: list[str] | None = None,
                       target: str = TARGET) -> list[str]:
    """Union of the included named groups minus every column of an excluded
    group, in schema order; columns in no named group never appear."""
    groups = feature_groups_of(columns, target)
    inc = include or NAMED_GROUPS
    unknown = [g for g in list(inc) + list(exclude or []) if g not in groups]
    if unknown:
        raise ValueError(f"unknown feature groups: {unknown}")
    chosen = {c for g in inc for c in groups[g]}
    dropped = {c for g in (exclude or []) for c in groups[g]}
    return [c for c in columns if c in chosen and c not in dropped and c != target]


def model_features(columns: list[str], feature_set: str = "all",
                   with_interactions: bool = True) -> list[str]:
    """A feature set of the source columns, then the interaction columns in
    their listed order."""
    source = [c for c in columns if not c.endswith("_x_period") and c != "time_period"]
    base = select_features_of(source, ABLATIONS[feature_set])
    if with_interactions:
        base = base + [f"{f}_x_period" for f in INTERACTION_FEATURES if f in columns]
    return base


# Row-level operators.

def drop_empty_columns(df: DataFrame) -> DataFrame:
    """Drop columns in which every value is NULL (or NaN); one aggregate pass."""
    counts = df.agg(*[F.count_if(~is_missing(f.name, f.dataType)).alias(f.name)
                      for f in df.schema.fields]).first()
    keep = [c for c in df.columns if counts[c] > 0]
    return df.select(*keep)


def drop_incomplete_rows(df: DataFrame) -> DataFrame:
    """Drop rows with a NULL, or NaN in a floating column, anywhere."""
    cond = None
    for f in df.schema.fields:
        ok = ~is_missing(f.name, f.dataType)
        cond = ok if cond is None else cond & ok
    return df.where(cond) if cond is not None else df


def usable_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows with no NULL or NaN in the named columns."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    cond = F.lit(True)
    for c in cols:
        cond = cond & ~is_missing(c, types[c])
    return df.where(cond)


def missing_profile(df: DataFrame) -> DataFrame:
    """Missing count and percent per column, in schema order."""
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(is_missing(f.name, f.dataType)).alias(f"_m{i}")
                   for i, f in enumerate(df.schema.fields)])
    entries = F.array(*[F.struct(F.lit(i + 1).alias("position"),
                                 F.lit(f.name).alias("column_name"),
                                 F.col(f"_m{i}").alias("n_missing"))
                        for i, f in enumerate(df.schema.fields)])
    return agg.select("_rows", F.inline(entries)).select(
        F.col("position").cast("int"), "column_name", "n_missing",
        (100.0 * F.col("n_missing") / F.col("_rows")).alias("pct_missing"))


def label_shares(df: DataFrame, target: str = TARGET) -> DataFrame:
    counts = df.where(F.col(target).isNotNull()).groupBy(target).agg(
        F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n").alias("_total"))
    return (counts.withColumn("_k", F.lit(1))
            .join(F.broadcast(total.withColumn("_k", F.lit(1))), "_k")
            .select(target, "n", (100.0 * F.col("n") / F.col("_total")).alias("pct")))


def year_splits(df: DataFrame, scheme: str | dict[str, list[int]] = "tree") -> DataFrame:
    """One row per (row, split) whose year list holds the row's year; each
    list is its own test, so overlapping lists give a row two splits."""
    lists = SPLIT_SCHEMES[scheme] if isinstance(scheme, str) else scheme
    tags = F.array_compact(F.array(*[F.when(F.col(YEAR).isin(ys), F.lit(name))
                                     for name, ys in lists.items()]))
    return df.withColumn("split", F.explode(tags))


def period_slices(df: DataFrame, years: list[int] | None = None) -> DataFrame | None:
    cuts = period_thirds(years or DEFAULT_PERIOD_YEARS)
    if cuts is None:
        return None
    return (df.withColumn("period", membership(YEAR, cuts))
            .where(F.col("period").isNotNull()))


def random_split(df: DataFrame, seed: int = 42,
                 probabilities: list[tuple[str, float]] | None = None) -> DataFrame:
    """Independent draw per row from the seed and row_id."""
    probs = probabilities or SPLIT_PROBABILITIES
    u = seeded_unit(seed, "row_id")
    expr, edge = None, 0.0
    for name, p in probs[:-1]:
        edge += p
        cond = u < F.lit(edge)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    expr = expr.otherwise(F.lit(probs[-1][0])) if expr is not None else F.lit(probs[-1][0])
    return df.withColumn("split", expr)


def split_shares(df: DataFrame, scheme: str = "tree") -> DataFrame:
    total = df.agg(F.count(F.lit(1)).alias("_all"))
    per = year_splits(df.select("row_id", YEAR, TARGET), scheme).groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(TARGET) == 1).alias("positives"),
        F.count(TARGET).alias("_labelled"))
    return (per.withColumn("_k", F.lit(1))
            .join(F.broadcast(total.withColumn("_k", F.lit(1))), "_k")
            .select("split", "rows", "positives",
                    F.when(F.col("_labelled") == 0, F.lit(None))
                    .otherwise(100.0 * F.col("positives") / F.col("_labelled"))
                    .alias("success_pct"),
                    (100.0 * F.col("rows") / F.col("_all")).alias("share_pct")))


def balanced_weights(labelled: DataFrame, target: str = TARGET) -> DataFrame:
    """n / (2 * n_c) for labels 0 and 1; 1.0 for a label with no rows."""
    agg = labelled.agg(F.count(F.lit(1)).alias("n"),
                       F.count_if(F.col(target) == 0).alias("n0"),
                       F.count_if(F.col(target) == 1).alias("n1"))
    rows = F.array(F.struct(F.lit(0).cast("long").alias(target), F.col("n0").alias("n_class")),
                   F.struct(F.lit(1).cast("long").alias(target), F.col("n1").alias("n_class")))
    out = agg.select("n", F.inline(rows))
    return out.select(target, "n_class",
                      F.when(F.col("n_class") == 0, F.lit(1.0))
                      .otherwise(F.col("n") / (2.0 * F.col("n_class"))).alias("weight"))


def with_time_period(df: DataFrame) -> DataFrame:
    if "time_period" in df.columns:
        return df
    return df.withColumn("time_period", time_period_code(YEAR))


def with_interactions(df: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Add f_x_period = f * time_period (as a double) in one projection."""
    out = with_time_period(df)
    feats = [f for f in (features or INTERACTION_FEATURES) if f in out.columns]
    return out.withColumns({f"{f}_x_period": F.col(f).cast("double") * F.col("time_period")
                            for f in feats})


def long_values(df: DataFrame, keys: list[str], features: list[str]) -> DataFrame:
    """(keys..., feature, value) with the value as a double."""
    return df.select(*keys, *[F.col(c).cast("double").alias(c) for c in features]).unpivot(
        keys, features, "feature", "value")


def fit_scaler(train: DataFrame, features: list[str]) -> DataFrame:
    """Mean and population deviation per feature over valid training values;
    a constant or missing feature scales by 1, a missing mean is 0. A constant is
    told by its extremes, since its computed deviation can be a rounding error."""
    aggs = []
    for c in features:
        v = F.when(~(F.col(c).isNull() | F.isnan(F.col(c).cast("double"))),
                   F.col(c).cast("double"))
        same = F.min(v) == F.max(v)
        aggs += [F.when(same, F.min(v)).otherwise(F.avg(v)).alias(f"m_{c}"),
                 F.when(same, 0.0).otherwise(F.stddev_pop(v)).alias(f"s_{c}")]
    stats = train.agg(*aggs)
    entries = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"m_{c}").alias("mean"),
                                 F.col(f"s_{c}").alias("sd")) for c in features])
    return stats.select(F.inline(entries)).select(
        "feature", F.coalesce("mean", F.lit(0.0)).alias("mean"),
        F.when(F.col("sd").isNull() | (F.col("sd") == 0), F.lit(1.0))
        .otherwise(F.col("sd")).alias("scale"))


def standardize_long(rows: DataFrame, scaler: DataFrame, keys: list[str],
                     features: list[str]) -> DataFrame:
    long = long_values(rows, keys, features)
    z = F.when(F.col("value").isNull() | F.isnan("value"), F.lit(None)).otherwise(
        (F.col("value") - F.col("mean")) / F.col("scale"))
    return long.join(F.broadcast(scaler), "feature").select(
        *keys, "feature", "value", z.alias("z"))


def feature_vectors(df: DataFrame, features: list[str], target: str = TARGET) -> DataFrame:
    """Usable rows with features as array<double> in the given order."""
    ok = usable_rows(df.where(F.col(target).isNotNull()), features)
    return ok.select(*[c for c in ok.columns if c in ("row_id", "split")],
                     F.col(target).cast("int").alias("label"),
                     F.array(*[F.col(c).cast("double") for c in features]).alias("features"))


def seeded_sample(df: DataFrame, n: int, seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) rows, the n smallest by a seeded hash of row_id
    (ties by row_id): a top-k per task, then a merge of those."""
    return (df.withColumn("_h", seeded_hash(seed, "row_id"))
            .orderBy("_h", "row_id").limit(n).drop("_h"))


def fold_assignment(rows: DataFrame, k: int = 5, seed: int = 42,
                    stratified: bool = True, target: str = TARGET) -> DataFrame:
    """Fold = (rank by seeded hash, ties by row_id, within each label) mod k.

    Ranks come from the two-level prefix sum with buckets cut evenly on the
    uniform hash, so fold sizes within a label differ by at most one.
    """
    groups = [target] if stratified else []
    h = seeded_hash(seed, "row_id")
    base = rows.select("row_id", target, h.alias("_h"), F.lit(1).alias("one"))
    n_buckets = bucket_count(base.count())
    bucket = F.floor(F.col("_h") * F.lit(n_buckets) / F.lit(4294967296.0))
    ranked = running_counts(base, groups, "_h", ["one"], descending=False,
                            n_buckets=n_buckets, tiebreak=["row_id"], bucket=bucket)
    return ranked.select("row_id", target,
                         ((F.col("cum_one") - 1) % F.lit(k)).cast("int").alias("fold"))


# Jobs over the modelling table.

def read_features(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "company_features")


def feature_table_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop empty columns, then incomplete rows; write the result as CSV with
    a header and the shape before and after beside it; return the CSV read
    back with the cleaned schema."""
    raw = read_features(spark, data_dir)
    cleaned = drop_incomplete_rows(drop_empty_columns(raw))
    root = store_dir(spark, data_dir)
    path = write_csv(spark, f"{root}/cleaned_features", cleaned)
    back = read_feature_csv(spark, path, schema=cleaned.schema)
    shape = spark.createDataFrame(
        [(raw.count(), len(raw.columns), back.count(), len(back.columns))],
        "rows_before bigint, columns_before int, rows_after bigint, columns_after int")
    shape.coalesce(1).write.mode("overwrite").json(f"{path}_shape")
    return back


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing_profile(read_features(spark, data_dir))


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_shares(read_features(spark, data_dir))


def feature_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = read_features(spark, data_dir).columns
    pos = {c: i + 1 for i, c in enumerate(cols)}
    rows = [(g, c, pos[c]) for g, members in feature_groups_of(cols).items()
            for c in members]
    return spark.createDataFrame(rows, "group_name string, feature string, position int")


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = read_features(spark, data_dir).columns
    rows = []
    for name, excluded in ABLATIONS.items():
        chosen = select_features_of(cols, excluded)
        rows += [(name, i + 1, c, len(chosen)) for i, c in enumerate(chosen)]
    return spark.createDataFrame(
        rows, "feature_set string, rank int, feature string, n_features int")


def split_by_year(spark: SparkSession, data_dir: str, scheme: str = "tree") -> DataFrame:
    df = read_features(spark, data_dir).select("row_id", YEAR, TARGET)
    return year_splits(df, scheme).select("row_id", "split", YEAR, TARGET)


def split_periods(spark: SparkSession, data_dir: str,
                  years: list[int] | None = None) -> DataFrame:
    df = read_features(spark, data_dir).select("row_id", YEAR, TARGET)
    sliced = period_slices(df, years)
    if sliced is None:
        return spark.createDataFrame(
            [], "row_id bigint, period string, founded_year bigint, success bigint")
    return sliced.select("row_id", "period", YEAR, TARGET)


def split_random(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    return random_split(read_features(spark, data_dir).select("row_id"), seed)


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_shares(read_features(spark, data_dir))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_features(spark, data_dir)
    train = df.where(F.col(YEAR).isin(SPLIT_SCHEMES["tree"]["train"])
                     & F.col(TARGET).isNotNull())
    return balanced_weights(train)


def time_period(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_features(spark, data_dir).select("row_id", YEAR)
    return with_time_period(df).select("row_id", YEAR, "time_period")


def time_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    df = with_interactions(read_features(spark, data_dir))
    return df.select("row_id", "time_period",
                     *[f"{f}_x_period" for f in INTERACTION_FEATURES])


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_features(spark, data_dir)
    feats = select_features_of(df.columns)
    rows = year_splits(df, "network")
    scaler = fit_scaler(rows.where(F.col("split") == "train"), feats)
    return standardize_long(rows, scaler, ["row_id", "split"], feats)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    df = with_interactions(read_features(spark, data_dir))
    feats = model_features(df.columns)
    return feature_vectors(year_splits(df, "tree"), feats)


def sample_rows(spark: SparkSession, data_dir: str, n: int = 1000,
                seed: int = 42) -> DataFrame:
    return seeded_sample(read_features(spark, data_dir).select("row_id", TARGET), n, seed)


def cv_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_by_year(spark, data_dir).where(F.col("split").isin("train", "val"))


def assign_folds(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42,
                 stratified: bool = True) -> DataFrame:
    rows = cv_pool(spark, data_dir).where(F.col(TARGET).isNotNull())
    return fold_assignment(rows, k, seed, stratified)


# Reference SQL (DuckDB) stating what the jobs above return.

# The modelling table's documented columns, in schema order.
FEATURE_TABLE_COLUMNS = (
    ["row_id", "company_id", "success", "founded_year"] + TEAM_COLUMNS
    + ["gdp_growth", "consumer_confidence", "treasury_rate_10y", "vc_total_funding",
       "vc_deal_count_state", "days_since_funding", "company_age", "state_code",
       "city_population", "velocity", "real_estate_index"]
    + [f"topic_prob_{i}" for i in range(15)] + ["legacy_score"])
_FLOAT_COLUMNS = {"gdp_growth", "consumer_confidence", "treasury_rate_10y",
                  "vc_total_funding", "vc_deal_count_state", "company_age",
                  "city_population", "velocity", "real_estate_index", "legacy_score"} | {
    f"topic_prob_{i}" for i in range(15)}
_CLEAN_COLUMNS = [c for c in FEATURE_TABLE_COLUMNS if c != "legacy_score"]
_ALL_FEATURES = select_features_of(FEATURE_TABLE_COLUMNS)


def _missing_sql(c: str) -> str:
    return f"({c} IS NULL OR isnan({c}))" if c in _FLOAT_COLUMNS else f"{c} IS NULL"


FEATURE_TABLE_CLEANING_SQL = f"""
SELECT {", ".join(_CLEAN_COLUMNS)} FROM company_features
WHERE {" AND ".join("NOT " + _missing_sql(c) for c in _CLEAN_COLUMNS)}
"""

NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT {i + 1} AS position, '{c}' AS column_name, "
    f"count(*) FILTER (WHERE {_missing_sql(c)}) AS n_missing, "
    f"100.0 * count(*) FILTER (WHERE {_missing_sql(c)}) / count(*) AS pct_missing "
    f"FROM company_features" for i, c in enumerate(FEATURE_TABLE_COLUMNS))

LABEL_DISTRIBUTION_SQL = """
SELECT success, count(*) AS n, 100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM company_features WHERE success IS NOT NULL GROUP BY success
"""

_TREE_SPLITS_SQL = """
SELECT row_id, 'train' AS split, founded_year, success FROM company_features
WHERE founded_year BETWEEN 2012 AND 2017
UNION ALL SELECT row_id, 'val', founded_year, success FROM company_features
WHERE founded_year BETWEEN 2018 AND 2020
UNION ALL SELECT row_id, 'test', founded_year, success FROM company_features
WHERE founded_year BETWEEN 2020 AND 2022
"""

SPLIT_BY_YEAR_SQL = _TREE_SPLITS_SQL

SPLIT_PERIODS_SQL = """
SELECT row_id, CASE WHEN founded_year BETWEEN 2012 AND 2014 THEN 'early'
                    WHEN founded_year BETWEEN 2015 AND 2018 THEN 'mid'
                    ELSE 'recent' END AS period, founded_year, success
FROM company_features WHERE founded_year BETWEEN 2012 AND 2022
"""

SPLIT_RANDOM_SQL = """
WITH u AS (SELECT row_id,
                  ('0x' || substr(md5('42:' || CAST(row_id AS VARCHAR)), 1, 8))::BIGINT
                    / 4294967296.0 AS u
           FROM company_features)
SELECT row_id, CASE WHEN u < 0.8 THEN 'train' WHEN u < 0.8 + 0.1 THEN 'val'
                    ELSE 'test' END AS split
FROM u
"""

SPLIT_SUMMARY_SQL = f"""
WITH s AS ({_TREE_SPLITS_SQL})
SELECT split, count(*) AS rows, count(*) FILTER (WHERE success = 1) AS positives,
       CASE WHEN count(success) = 0 THEN NULL
            ELSE 100.0 * count(*) FILTER (WHERE success = 1) / count(success) END
         AS success_pct,
       100.0 * count(*) / (SELECT count(*) FROM company_features) AS share_pct
FROM s GROUP BY split
"""

CLASS_WEIGHTS_SQL = """
WITH t AS (SELECT success FROM company_features
           WHERE founded_year BETWEEN 2012 AND 2017 AND success IS NOT NULL),
c AS (SELECT count(*) AS n, count(*) FILTER (WHERE success = 0) AS n0,
             count(*) FILTER (WHERE success = 1) AS n1 FROM t)
SELECT CAST(0 AS BIGINT) AS success, n0 AS n_class,
       CASE WHEN n0 = 0 THEN 1.0 ELSE n / (2.0 * n0) END AS weight FROM c
UNION ALL
SELECT CAST(1 AS BIGINT), n1, CASE WHEN n1 = 0 THEN 1.0 ELSE n / (2.0 * n1) END FROM c
"""

_PERIOD_CODE_SQL = """CAST(CASE WHEN founded_year BETWEEN 2012 AND 2014 THEN 0
     WHEN founded_year BETWEEN 2015 AND 2018 THEN 1
     WHEN founded_year BETWEEN 2019 AND 2022 THEN 2 ELSE 1 END AS INTEGER)"""

TIME_PERIOD_SQL = f"""
SELECT row_id, founded_year, {_PERIOD_CODE_SQL} AS time_period FROM company_features
"""

TIME_INTERACTIONS_SQL = f"""
SELECT row_id, time_period,
       {", ".join(f"CAST({f} AS DOUBLE) * time_period AS {f}_x_period"
                  for f in INTERACTION_FEATURES)}
FROM (SELECT *, {_PERIOD_CODE_SQL} AS time_period FROM company_features)
"""

_NETWORK_SPLITS_SQL = f"""
SELECT row_id, CASE WHEN founded_year BETWEEN 2012 AND 2018 THEN 'train'
                    WHEN founded_year BETWEEN 2019 AND 2020 THEN 'val'
                    ELSE 'test' END AS split,
       {", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in _ALL_FEATURES)}
FROM company_features WHERE founded_year BETWEEN 2012 AND 2022
"""

STANDARDIZE_SQL = f"""
WITH s AS ({_NETWORK_SPLITS_SQL}),
l AS (SELECT * FROM s UNPIVOT INCLUDE NULLS (value FOR feature IN ({", ".join(_ALL_FEATURES)}))),
st AS (SELECT feature,
              coalesce(avg(value) FILTER (WHERE value IS NOT NULL AND NOT isnan(value)), 0.0)
                AS mean,
              stddev_pop(value) FILTER (WHERE value IS NOT NULL AND NOT isnan(value)) AS sd
       FROM l WHERE split = 'train' GROUP BY feature)
SELECT l.row_id, l.split, l.feature, l.value,
       CASE WHEN l.value IS NULL OR isnan(l.value) THEN NULL
            ELSE (l.value - st.mean) / CASE WHEN st.sd IS NULL OR st.sd = 0 THEN 1.0
                                            ELSE st.sd END END AS z
FROM l JOIN st ON l.feature = st.feature
"""

_MODEL_FEATURES = _ALL_FEATURES + [f"{f}_x_period" for f in INTERACTION_FEATURES]

ASSEMBLE_FEATURES_SQL = f"""
WITH x AS (SELECT *, {", ".join(f"CAST({f} AS DOUBLE) * time_period AS {f}_x_period"
                                for f in INTERACTION_FEATURES)}
           FROM (SELECT *, {_PERIOD_CODE_SQL} AS time_period FROM company_features)),
s AS (SELECT x.*, 'train' AS split FROM x WHERE founded_year BETWEEN 2012 AND 2017
      UNION ALL SELECT x.*, 'val' FROM x WHERE founded_year BETWEEN 2018 AND 2020
      UNION ALL SELECT x.*, 'test' FROM x WHERE founded_year BETWEEN 2020 AND 2022)
SELECT row_id, split, CAST(success AS INTEGER) AS label,
       [{", ".join(f"CAST({c} AS DOUBLE)" for c in _MODEL_FEATURES)}] AS features
FROM s
WHERE success IS NOT NULL AND {" AND ".join(
    "NOT " + (f"({c} IS NULL OR isnan(CAST({c} AS DOUBLE)))") for c in _MODEL_FEATURES)}
"""

SAMPLE_ROWS_SQL = """
SELECT row_id, success FROM company_features
ORDER BY ('0x' || substr(md5('42:' || CAST(row_id AS VARCHAR)), 1, 8))::BIGINT, row_id
LIMIT 1000
"""

CV_POOL_SQL = f"SELECT * FROM ({_TREE_SPLITS_SQL}) WHERE split IN ('train', 'val')"

ASSIGN_FOLDS_SQL = f"""
SELECT row_id, success,
       CAST((row_number() OVER (PARTITION BY success ORDER BY
             ('0x' || substr(md5('42:' || CAST(row_id AS VARCHAR)), 1, 8))::BIGINT, row_id)
             - 1) % 5 AS INTEGER) AS fold
FROM ({CV_POOL_SQL}) WHERE success IS NOT NULL
"""

FEATURE_GROUPS_ROWS = [(g, c, FEATURE_TABLE_COLUMNS.index(c) + 1)
                       for g, members in feature_groups_of(FEATURE_TABLE_COLUMNS).items()
                       for c in members]

FEATURE_GROUPS_SQL = "SELECT * FROM (VALUES " + ", ".join(
    f"('{g}', '{c}', {p})" for g, c, p in FEATURE_GROUPS_ROWS
) + ") AS t(group_name, feature, position)"

SELECT_FEATURES_SQL = "SELECT * FROM (VALUES " + ", ".join(
    f"('{name}', {i + 1}, '{c}', {len(chosen)})"
    for name, chosen in ((n, select_features_of(FEATURE_TABLE_COLUMNS, ex))
                         for n, ex in ABLATIONS.items())
    for i, c in enumerate(chosen)
) + ") AS t(feature_set, rank, feature, n_features)"

