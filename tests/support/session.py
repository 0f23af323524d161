"""Local SparkSession setup and sample data paths for tests."""

import os
from pathlib import Path

from pyspark.sql import SparkSession

from tiffin import build_session


def create_local_session(checkpoint_dir: Path) -> SparkSession:
    """Create a local SparkSession, using ``checkpoint_dir`` unless one is already configured."""
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    spark = build_session("local[*]", spark_conf)
    spark.sparkContext.setLogLevel("OFF")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(str(checkpoint_dir))
    return spark


def get_sample_folder(scale: str) -> str:
    """Return the landing folder of the sample tables at the given scale."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)
