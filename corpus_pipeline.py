"""Turn raw documents into packed training sequences."""

from pyspark.sql import DataFrame, SparkSession

from aftertaste.llm import stages

STAGES = [
    ("language_id", stages.keep_known_languages),
    ("exact_dedup", stages.keep_one_copy),
    ("near_dedup", stages.keep_one_near_copy),
    ("source_mixing", stages.even_out_sources),
    ("packing", stages.pack),
]


def run(spark: SparkSession, input_dir: str) -> DataFrame:
    """Apply all stages to `documents.parquet` in `sf_dir`, and return where each piece of the survivors goes."""
    return stages.run_stages(spark, STAGES, input_dir)
