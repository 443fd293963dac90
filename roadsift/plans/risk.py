"""A saved fatality model, and the risk that it gives every merged record.

The model is a Spark ML pipeline whose first stage holds the values for missing codes and the
collapsing rules, so loading the folder is all that scoring needs, and no value is learned from the
scored rows.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadsift.operators.persist import materialize, write_table
from roadsift.operators.prepare import STUDY_COLLAPSE_RULES
from roadsift.operators.profile import collect_modes, usual_values
from roadsift.plans import study as S
from roadsift.plans.models import fit_model, split_inputs
from roadsift.plans.study_queries import merged_rows_deduplicated
from roadsift.settings import scratch_path


def preparation(modes: dict[str, int | None], fill: dict[str, int]) -> list:
    """Pipeline stages that turn raw feature columns into the study's feature vector.

    -1 becomes the column's mode, listed codes become 1, and what is null or negative then becomes
    the value in ``fill``.
    """
    def prepared(c: str) -> str:
        value = c if modes[c] is None else f"IF({c} = -1, {modes[c]}, {c})"
        codes = STUDY_COLLAPSE_RULES.get(c)
        listed = f"WHEN {value} IN ({', '.join(map(str, codes))}) THEN 1 " if codes else ""
        return f"CASE {listed}WHEN {value} >= 0 THEN {value} ELSE {fill[c]} END AS prepared_{c}"

    return [SQLTransformer(statement=f"SELECT *, {', '.join(map(prepared, S.FEATURES))} FROM __THIS__"),
            VectorAssembler(inputCols=[f"prepared_{c}" for c in S.FEATURES], outputCol="features")]


def save_risk_model(sample: DataFrame, path: str) -> None:
    """Fit the study's logistic regression on a balanced sample and save it with its preparation."""
    modes = collect_modes(sample, S.FEATURES)
    table = materialize(S.build_feature_table(sample, modes))
    fill = usual_values(table.where("is_train"), S.FEATURES)
    model = fit_model("logistic_regression", split_inputs(table)[0])
    PipelineModel([*preparation(modes, fill), model]).write().save(path)


def with_risk(rows: DataFrame, model_path: str, kept_share: float = S.SAMPLE_FRACTIONS[1]) -> DataFrame:
    """Add ``sample_risk``, the saved model's probability of a fatal accident, and ``risk``.

    The model saw all fatal rows but only ``kept_share`` of the others; ``risk`` undoes that.
    """
    scored = PipelineModel.load(model_path).transform(rows)
    s = F.col("sample_risk")
    return scored.withColumn("sample_risk", vector_to_array("probability")[0]).withColumn(
        "risk", kept_share * s / (kept_share * s + 1 - s)).select(*rows.columns, "sample_risk", "risk")


def fatality_risk_scores(spark: SparkSession, base_path: str, out_dir: str | None = None) -> DataFrame:
    """Fit, save and load the model, then score every deduplicated merged record with it."""
    out = out_dir or scratch_path(spark, "fatality_risk_scores")
    save_risk_model(S.study_sample(spark, base_path), f"{out}/model")
    scored = with_risk(merged_rows_deduplicated(spark, base_path), f"{out}/model")
    return write_table(scored.select(*S.ROW_KEYS, "Accident_Severity", "sample_risk", "risk"), f"{out}/scored")
