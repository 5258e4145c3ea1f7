"""Transaction fraud scoring learned from investigated cases.

Labels come from each transaction's latest decided case. Features use only
the transaction and its member's *other* transactions (leave-one-out member
aggregates), never case data. Every labelled transaction is scored by a
model that did not see it (k-fold cross-fitting); unlabelled ones by a model
fitted on all labels. Training and scoring run on Spark ML.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.functions import casts as C
from carepulse.sources.storage import written

# The model's inputs: the watch-word merchant, international and large-amount
# signals. With about one labelled transaction in a hundred, a model with few
# parameters ranks held-out transactions better than a wide one.
NUMERIC_FEATURES = ("f_watch_substring", "is_international", "is_large_txn")


def case_labels(cases: DataFrame) -> DataFrame:
    """Per transaction id: 1 if its latest decided case is confirmed, 0 if cleared."""
    decided = cases.where(F.col("outcome").isin("confirmed", "cleared")).select(
        C.id_cast("txn_id").alias("txn_id"), "opened_at", "case_id", "outcome")
    latest = decided.groupBy("txn_id").agg(F.max(F.struct("opened_at", "case_id", "outcome")).alias("c"))
    return latest.where(F.col("txn_id").isNotNull()).select(
        "txn_id", (F.col("c.outcome") == "confirmed").cast("double").alias("label"))


def transaction_features(txns: DataFrame) -> DataFrame:
    """Per transaction: own-row features and leave-one-out member aggregates."""
    amt = F.when(F.col("amount").isNotNull() & ~F.isnan("amount"), F.col("amount"))
    t = txns.select(
        "txn_id", "member_id", C.group_text("category").alias("category"),
        C.title_case("payment_method").alias("payment_method"),
        F.coalesce(F.log1p(F.abs(amt)), F.lit(0.0)).alias("f_log_amount"),
        amt.isNull().cast("double").alias("f_amount_missing"),
        F.coalesce((amt < 0).cast("double"), F.lit(0.0)).alias("f_negative"),
        F.col("is_international").cast("double").alias("is_international"),
        F.col("is_large_txn").cast("double").alias("is_large_txn"),
        F.col("merchant_flag").cast("double").alias("merchant_flag"),
        C.keyword_flag_contains("merchant").cast("double").alias("f_watch_substring"),
        *[C.keyword_flag_contains("merchant", [w]).cast("double").alias(f"f_word_{w}")
          for w in ("fraud", "suspect", "unknown")],
        F.coalesce(F.dayofweek("txn_date").cast("double"), F.lit(0.0)).alias("f_dow"),
        F.coalesce(F.abs(amt), F.lit(0.0)).alias("_amt"),
    )
    per = t.groupBy("member_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("is_international").alias("_intl"),
        F.sum("f_watch_substring").alias("_watch"), F.sum("is_large_txn").alias("_large"),
        F.sum("_amt").alias("_sum_amt"))
    j = t.join(written(per, "member-totals"), "member_id", "left")
    others = (F.col("_n") - 1).cast("double")

    def loo(total: str, own: str) -> F.Column:
        return F.when(others > 0, (F.col(total) - F.col(own)) / others).otherwise(F.lit(0.0))

    mean_other = loo("_sum_amt", "_amt")
    return j.select(
        "txn_id", "category", "payment_method",
        *[c for c in ("f_log_amount", "f_amount_missing", "f_negative", "is_international",
                      "is_large_txn", "merchant_flag", "f_watch_substring", "f_word_fraud",
                      "f_word_suspect", "f_word_unknown")],
        F.log1p(others).alias("f_log_member_txns"),
        loo("_intl", "is_international").alias("f_member_intl_share"),
        loo("_watch", "f_watch_substring").alias("f_member_watch_share"),
        loo("_large", "is_large_txn").alias("f_member_large_share"),
        F.when(mean_other > 0, F.log1p(F.col("_amt")) - F.log1p(mean_other)).otherwise(F.lit(0.0))
        .alias("f_amount_vs_member"),
        "f_dow",
    )


def _pipeline(reg: float = 0.01):
    """The binary fraud signals into an L2-regularised logistic regression."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    vec = VectorAssembler(inputCols=list(NUMERIC_FEATURES), outputCol="features", handleInvalid="keep")
    lr = LogisticRegression(labelCol="label", featuresCol="features", regParam=reg, elasticNetParam=0.0,
                            maxIter=100)
    return Pipeline(stages=[vec, lr])


def _score(model, df: DataFrame) -> DataFrame:
    from pyspark.ml.functions import vector_to_array

    return model.transform(df).select("txn_id", vector_to_array("probability")[1].alias("fraud_score"))


def stratified_folds(labelled: DataFrame, folds: int, seed: int = 3, key: str = "txn_id") -> DataFrame:
    """(``key``, _fold): every fold gets the same share of each label (to within one).

    Labelled rows are put in a random order inside each label class and
    dealt round-robin to the folds. Equal class shares keep the fold models'
    intercepts alike, so their pooled held-out scores rank fairly. The order
    is a distributed global ranking, not a one-task window.
    """
    from carepulse.operators.ranking import global_positions

    keyed = labelled.select(key, "label")
    order = [F.col("label"), F.xxhash64(F.lit(seed), F.col(key)), F.col(key)]
    pos = global_positions(keyed, order, "_pos")
    return pos.select(key, F.pmod(F.col("_pos"), F.lit(folds)).cast("int").alias("_fold"))


def fraud_scores(txns: DataFrame, cases: DataFrame, folds: int = 5) -> DataFrame:
    """Fraud probability of every transaction, cross-fitted on the labelled ones."""
    feats = transaction_features(txns)
    labels = case_labels(cases)
    data = feats.join(labels, "txn_id", "left").checkpoint(eager=True)
    labelled = data.where(F.col("label").isNotNull())
    if labelled.isEmpty():  # nothing to learn from
        return data.select("txn_id", F.lit(0.0).alias("fraud_score"), F.lit(False).alias("labeled"))
    labelled = labelled.join(stratified_folds(labelled, folds), "txn_id", "inner")
    pipe = _pipeline()
    parts = []
    for f in range(folds):
        train = labelled.where(F.col("_fold") != f)
        test = labelled.where(F.col("_fold") == f)
        if train.select("label").distinct().count() < 2:
            continue
        parts.append(_score(pipe.fit(train), test))
    full = pipe.fit(labelled)
    parts.append(_score(full, data.where(F.col("label").isNull())))
    scored = parts[0]
    for p in parts[1:]:
        scored = scored.unionByName(p)
    return (data.select("txn_id", F.col("label").isNotNull().alias("labeled"))
            .join(scored, "txn_id", "left")
            .select("txn_id", F.coalesce("fraud_score", F.lit(0.0)).alias("fraud_score"), "labeled"))


def roc_auc(scored: DataFrame, labels: DataFrame) -> float:
    """Area under the ROC curve of scores against labels."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    j = scored.join(labels, "txn_id", "inner").select(
        F.col("fraud_score").alias("rawPrediction"), "label")
    return BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label",
                                         metricName="areaUnderROC").evaluate(j)


def train_fraud_model(txns: DataFrame, cases: DataFrame, model_path: str, holdout_fold: int = 0,
                      folds: int = 5) -> DataFrame:
    """Fit on all but one fold, measure the held-out AUC, save the model.

    Returns one row: model path, training and held-out row counts, held-out AUC.
    """
    feats = transaction_features(txns)
    labels = case_labels(cases)
    data = feats.join(labels, "txn_id", "inner").checkpoint(eager=True)
    data = data.join(stratified_folds(data, folds), "txn_id", "inner")
    train = data.where(F.col("_fold") != holdout_fold)
    test = data.where(F.col("_fold") == holdout_fold)
    model = _pipeline().fit(train)
    auc = roc_auc(_score(model, test), test.select("txn_id", "label"))
    model.write().save(model_path)
    spark = txns.sparkSession
    return spark.createDataFrame(
        [(model_path, train.count(), test.count(), float(auc))],
        "model_path string, train_rows bigint, holdout_rows bigint, holdout_auc double")
