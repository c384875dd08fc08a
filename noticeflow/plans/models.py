"""Learned models over the takedown tables, as Spark ML pipelines.

* :func:`learned_domain_category` -- the category rule list labels a domain
  only when it contains a known platform name; everything else is
  ``Other/Unknown``.  A multinomial logistic regression over hashed character
  trigrams and dot-separated name parts, trained on the distinct domains the
  rules do label, proposes a category for the rest.
* :func:`abuser_flag_model` -- a logistic regression that scores each request
  row for the chance that its sender is flagged abusive, from the sender and
  owner names (hashed), the log-scaled URL counters and how many of the
  request's domain rows fall into each platform category.

Both train and score with Spark ML, whose optimisers aggregate gradients
across partitions (``treeAggregate``), so training data is never gathered in
one place.  Features are hashed into a fixed-width vector, so the model size
does not grow with the number of distinct domains or senders.  Held-out rows
are chosen by a hash of the key, so a rerun makes the same split.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, HashingTF, IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noticeflow.functions.categories import DEFAULT_LABEL, NULL_LABEL, categorize, category_labels
from noticeflow.operators.joins import join_domains_requests
from noticeflow.plans.targeting import DOMAIN_CATEGORY_SQL, request_months
from noticeflow.plans.volume import REQUEST_MONTH_SQL
from noticeflow.session import fresh_dir, written
from noticeflow.sources.tables import DOMAINS, REQUESTS, read_table

COUNTERS = ("urls_removed", "urls_not_indexed", "urls_no_action", "urls_pending")


def held_out(key, percent: int) -> F.Column:
    """True for about ``percent`` % of keys, chosen by a stable hash."""
    return F.pmod(F.xxhash64(key), F.lit(100)) < percent


# ------------------------------------------------------------ domain categories


def domain_tokens(domain: str = "domain") -> F.Column:
    """Character trigrams of the padded, lower-cased domain, plus its name parts."""
    d = F.concat(F.lit("^"), F.lower(F.col(domain)), F.lit("$"))
    grams = F.transform(F.sequence(F.lit(1), F.greatest(F.length(d) - 2, F.lit(1))), lambda i: F.substring(d, i, 3))
    parts = F.filter(F.split(F.lower(F.col(domain)), r"[.\-]"), lambda p: F.length(p) > 0)
    return F.concat(grams, F.transform(parts, lambda p: F.concat(F.lit("w:"), p)))


def learned_domain_category(
    domains: DataFrame,
    num_features: int = 1 << 18,
    max_iter: int = 50,
    reg_param: float = 1e-4,
    min_confidence: float = 0.0,
    holdout_percent: int = 0,
) -> DataFrame:
    """Propose categories for the distinct domains the rules leave unlabelled.

    Returns one row per distinct non-null domain whose rule label is
    ``Other/Unknown``: the number of domain rows naming it, the model's label
    and its probability, and ``category`` -- the model's label when its
    probability reaches ``min_confidence``, else ``Other/Unknown``.

    With ``holdout_percent > 0`` that share of the rule-labelled domains is
    kept out of training; :func:`domain_model_holdout` reports how well the
    model recovers their rule labels.
    """
    model, distinct = _fit_domain_model(domains, num_features, max_iter, reg_param, holdout_percent)
    unlabelled = distinct.where(F.col("rule_category") == DEFAULT_LABEL)
    scored = model.transform(unlabelled.withColumn("tokens", domain_tokens()))
    confidence = F.array_max(vector_to_array("probability"))
    return scored.select(
        "domain",
        "domain_rows",
        F.col("predicted_category").alias("learned_category"),
        confidence.alias("confidence"),
        F.when(confidence >= min_confidence, F.col("predicted_category"))
        .otherwise(F.lit(DEFAULT_LABEL))
        .alias("category"),
    )


def domain_model_holdout(
    domains: DataFrame,
    holdout_percent: int = 20,
    num_features: int = 1 << 18,
    max_iter: int = 50,
    reg_param: float = 1e-4,
) -> DataFrame:
    """Rule label and model label of each held-out rule-labelled domain."""
    model, distinct = _fit_domain_model(domains, num_features, max_iter, reg_param, holdout_percent)
    test = distinct.where(
        ~F.col("rule_category").isin(DEFAULT_LABEL, NULL_LABEL) & held_out("domain", holdout_percent)
    )
    scored = model.transform(test.withColumn("tokens", domain_tokens()))
    return scored.select("domain", "rule_category", F.col("predicted_category").alias("learned_category"))


def _fit_domain_model(domains, num_features, max_iter, reg_param, holdout_percent):
    distinct = (
        domains.where(F.col("domain").isNotNull())
        .groupBy("domain")
        .agg(F.count(F.lit(1)).alias("domain_rows"))
        .withColumn("rule_category", categorize("domain"))
    )
    train = distinct.where(~F.col("rule_category").isin(DEFAULT_LABEL, NULL_LABEL))
    if holdout_percent > 0:
        train = train.where(~held_out("domain", holdout_percent))
    known = [c for c in category_labels() if c not in (DEFAULT_LABEL, NULL_LABEL)]
    indexer = StringIndexer(inputCol="rule_category", outputCol="label", stringOrderType="alphabetAsc")
    indexer_model = indexer.fit(train.sparkSession.createDataFrame([(c,) for c in known], ["rule_category"]))
    pipeline = Pipeline(
        stages=[
            HashingTF(inputCol="tokens", outputCol="features", numFeatures=num_features, binary=True),
            LogisticRegression(family="multinomial", maxIter=max_iter, regParam=reg_param),
            IndexToString(inputCol="prediction", outputCol="predicted_category", labels=indexer_model.labels),
        ]
    )
    model = pipeline.fit(indexer_model.transform(train.withColumn("tokens", domain_tokens())))
    return model, distinct


def domain_category_drift(
    requests: DataFrame, domains: DataFrame, learned: DataFrame | None = None, min_confidence: float = 0.5
) -> DataFrame:
    """Per month: how much of the targeted-domain set the rule list leaves unlabelled.

    A domain counts once in every month in which a request names it (month
    of the request date; rows without a valid date are left out).  Columns:
    distinct domains, those the rules label ``Other/Unknown``, their share,
    and -- when ``learned`` (``domain, confidence``, as returned by
    :func:`learned_domain_category`) is given -- how many of them the learned
    model labels with at least ``min_confidence``.

    (domain, month) pairs are deduplicated before the per-month count, so a
    month's work is spread over the shuffle by domain.
    """
    pairs = join_domains_requests(
        domains.where(F.col("domain").isNotNull()).select("request_id", "domain"), request_months(requests)
    )
    per_month = pairs.where(F.col("month").isNotNull()).select("month", "domain").distinct()
    unlabelled = categorize("domain") == DEFAULT_LABEL
    figures = [
        F.count(F.lit(1)).alias("domains"),
        F.count_if(unlabelled).alias("unlabelled_domains"),
    ]
    if learned is not None:
        confident = learned.where(F.col("confidence") >= min_confidence).select(
            "domain", F.lit(True).alias("_confident")
        )
        per_month = per_month.join(confident, "domain", "left")
        figures.append(F.count_if(unlabelled & F.coalesce(F.col("_confident"), F.lit(False))).alias("learned_labels"))
    out = per_month.groupBy("month").agg(*figures)
    return out.withColumn("unlabelled_share", F.col("unlabelled_domains") / F.col("domains")).orderBy("month")


# ------------------------------------------------------------ abusive senders


def request_features(requests: DataFrame, domains: DataFrame) -> DataFrame:
    """Request rows with log counters and per-category domain-row counts.

    Domain rows are counted per (request id, category) with partial
    aggregation before the shuffle, pivoted over the fixed label list (no
    extra pass to find the labels), and left-joined to the request rows; a
    request without domain rows gets zeros.
    """
    labels = category_labels()
    per_request = (
        domains.where(F.col("request_id").isNotNull())
        .select("request_id", categorize("domain").alias("category"))
        .groupBy("request_id")
        .pivot("category", labels)
        .agg(F.count(F.lit(1)))
    )
    cat_cols = [f"domains_{i}" for i in range(len(labels))]
    per_request = per_request.select("request_id", *[F.col(f"`{c}`").alias(n) for c, n in zip(labels, cat_cols)])
    logs = [F.log1p(F.greatest(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0))).alias(f"log_{c}")
            for c in COUNTERS]
    base = requests.select(
        "request_id",
        F.coalesce(F.col("reporter_name"), F.lit("\u0000")).alias("reporter_key"),
        F.coalesce(F.col("owner_name"), F.lit("\u0000")).alias("owner_key"),
        "reporter_name",
        "owner_name",
        "from_abuser",
        *logs,
    )
    joined = base.join(per_request, "request_id", "left")
    return joined.fillna(0, subset=cat_cols).withColumn(
        "domain_rows", sum((F.col(c) for c in cat_cols), F.lit(0)).cast("double")
    )


def _without_summary(spark: SparkSession, model: LogisticRegressionModel) -> LogisticRegressionModel:
    """The fitted model without the summary of its training.

    The summary of a two-class model holds on to the session, which can't be sent to tasks once any table was observed in it.
    """
    path = fresh_dir(spark, "model")
    model.save(path)
    return LogisticRegressionModel.load(path)


def feature_vectors(features: DataFrame, num_features: int) -> DataFrame:
    """``features`` with all its inputs to the model in one vector, written once for training and scoring.

    The assembled column describes each of its hundreds of thousands of entries in its metadata, which Spark would send to
    tasks again in every step of the training.  So the metadata is dropped, and the written rows have no plan that holds it.
    """
    numeric = [f"log_{c}" for c in COUNTERS] + [c for c in features.columns if c.startswith("domains_")] + ["domain_rows"]
    hashed = FeatureHasher(inputCols=["reporter_key", "owner_key"], outputCol="names", numFeatures=num_features).transform(features)
    numbers = VectorAssembler(inputCols=numeric, outputCol="numbers").transform(hashed)
    vectors = VectorAssembler(inputCols=["names", "numbers"], outputCol="features").transform(numbers).withMetadata("features", {})
    return written(features.sparkSession, vectors.drop("reporter_key", "owner_key", "names", "numbers", *numeric), "feature-vectors")


def abuser_flag_model(
    requests: DataFrame,
    domains: DataFrame,
    holdout_percent: int = 20,
    num_features: int = 1 << 18,
    max_iter: int = 50,
    reg_param: float = 1e-3,
) -> DataFrame:
    """Score every request row for the chance its sender is flagged abusive.

    Trains on the rows with a known flag outside the held-out share (chosen
    by a hash of request id, so every row of one request falls on the same
    side) and scores all rows.  Columns: request id, sender and owner names,
    the stored flag, ``abuse_score`` (probability of the flag) and
    ``held_out`` (whether the row was kept out of training).
    """
    labelled = feature_vectors(request_features(requests, domains), num_features).withColumn(
        "held_out", F.coalesce(held_out("request_id", holdout_percent), F.lit(False))
    )
    train = labelled.where(F.col("from_abuser").isNotNull() & ~F.col("held_out")).withColumn(
        "label", F.col("from_abuser").cast("double")
    )
    model = _without_summary(requests.sparkSession, LogisticRegression(maxIter=max_iter, regParam=reg_param).fit(train))
    scored = model.transform(labelled)
    return scored.select(
        "request_id",
        "reporter_name",
        "owner_name",
        "from_abuser",
        vector_to_array("probability")[1].alias("abuse_score"),
        "held_out",
    )


def abuser_model_auc(scored: DataFrame) -> float:
    """Area under the ROC curve of ``abuse_score`` on held-out rows with a flag."""
    test = scored.where(F.col("held_out") & F.col("from_abuser").isNotNull()).select(
        F.col("abuse_score").alias("rawPrediction"), F.col("from_abuser").cast("double").alias("label")
    )
    return BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(test)


# ------------------------------------------------------------ jobs over a folder


def run_learned_domain_category(spark: SparkSession, base: str) -> DataFrame:
    return learned_domain_category(read_table(spark, base, DOMAINS, ["domain"]))


def run_domain_category_drift(spark: SparkSession, base: str) -> DataFrame:
    """Monthly unlabelled share, with the domain model trained on the same domain rows."""
    domains = read_table(spark, base, DOMAINS, ["request_id", "domain"])
    requests = read_table(spark, base, REQUESTS, ["request_id", "request_date"])
    return domain_category_drift(requests, domains, learned_domain_category(domains.select("domain")))


def run_abuser_flag_model(spark: SparkSession, base: str) -> DataFrame:
    requests = read_table(
        spark, base, REQUESTS, ["request_id", "reporter_name", "owner_name", "from_abuser", *COUNTERS]
    )
    return abuser_flag_model(requests, read_table(spark, base, DOMAINS, ["request_id", "domain"]))


# Expected-result SQL (DuckDB) for the drift report without learned labels.
DOMAIN_CATEGORY_DRIFT_SQL = f"""
WITH r AS (SELECT request_id, {REQUEST_MONTH_SQL} AS month FROM takedown_requests),
     p AS (SELECT DISTINCT r.month, d.domain FROM takedown_domains d JOIN r ON d.request_id = r.request_id
           WHERE d.domain IS NOT NULL AND r.month IS NOT NULL)
SELECT month, count(*) AS domains,
       count(*) FILTER (WHERE ({DOMAIN_CATEGORY_SQL}) = 'Other/Unknown') AS unlabelled_domains,
       (count(*) FILTER (WHERE ({DOMAIN_CATEGORY_SQL}) = 'Other/Unknown')) / count(*) AS unlabelled_share
FROM p GROUP BY ALL ORDER BY month"""
