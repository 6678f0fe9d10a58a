"""Classification metrics, using the stored segments as ground truth."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_by_accuracy(predictions_df: DataFrame, model_cols: Sequence[str]) -> DataFrame:
    """Compute each model's train and test accuracy in one aggregation and rank by test accuracy."""
    metrics_sql = ", ".join(
        f"named_struct('model', '{model}',"
        " 'n_train', count_if(split = 'train'), 'n_test', count_if(split = 'test'),"
        f" 'train_accuracy', avg(int({model} = cluster)) FILTER (WHERE split = 'train'),"
        f" 'test_accuracy', avg(int({model} = cluster)) FILTER (WHERE split = 'test'))"
        for model in model_cols
    )
    metrics_df = predictions_df.selectExpr(f"array({metrics_sql}) AS board").select(
        F.inline("board")
    )
    return metrics_df.withColumn(
        "place", F.rank().over(Window.orderBy(F.desc("test_accuracy")))
    )


def confusion_matrix(predictions_df: DataFrame) -> DataFrame:
    """Count products by ``cluster`` and ``predicted``, with cluster shares and overall accuracy."""
    counts_df = predictions_df.groupBy("cluster", "predicted").agg(
        F.count("*").alias("n_products")
    )
    count = F.col("n_products")
    global_window = Window.partitionBy()
    n_correct = F.when(F.col("cluster") == F.col("predicted"), count).otherwise(0)
    return counts_df.withColumns(
        {
            "share": count / F.sum(count).over(Window.partitionBy("cluster")),
            "accuracy": F.sum(n_correct).over(global_window)
            / F.sum(count).over(global_window),
        }
    )


def precision_and_recall(
    predictions_df: DataFrame, model_cols: Sequence[str]
) -> DataFrame:
    """Compute precision, recall and their underlying counts for each model and segment."""
    unpivoted_df = predictions_df.unpivot(
        "cluster", list(model_cols), "model", "predicted"
    )
    counts_df = unpivoted_df.groupBy("model", "cluster", "predicted").count()
    exploded_df = counts_df.selectExpr(
        "*", "explode(array_distinct(array(cluster, predicted))) AS segment"
    )
    totals_df = exploded_df.groupBy("model", "segment").agg(
        F.expr("sum(IF(cluster = segment, count, 0)) AS n_products"),
        F.expr("sum(IF(predicted = segment, count, 0)) AS n_predicted"),
        F.expr("sum(IF(predicted = cluster, count, 0)) AS n_correct"),
    )
    return totals_df.withColumnRenamed("segment", "cluster").selectExpr(
        "*",
        "try_divide(n_correct, n_predicted) AS precision",
        "try_divide(n_correct, n_products) AS recall",
    )
