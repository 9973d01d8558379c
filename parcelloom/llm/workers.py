"""Helpers for running this package's vectorized code in Spark's Python workers."""

import io
import zipfile
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

import parcelloom
from parcelloom.llm.arrays import slice_by_cost
from parcelloom.sources.storage import StoragePath
from parcelloom.workspace import create_scratch_folder

# Intermediate arrays are many times larger than the input text. This size keeps them in CPU cache.
SLICE_BYTES = 1 << 20

_ARCHIVE = "parcelloom-workers.zip"


def ship_library(spark: SparkSession) -> None:
    """Distribute the package to the executors once, so it does not have to be installed there."""
    root = Path(parcelloom.__file__).parent
    sc = spark.sparkContext
    imported_from_archive = not root.is_dir()
    if imported_from_archive or any(uri.endswith(_ARCHIVE) for uri in sc.listFiles):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in root.rglob("*.py"):
            archive.writestr(
                module.relative_to(root.parent).as_posix(), module.read_bytes()
            )
    archive_path = StoragePath(spark, create_scratch_folder(spark)) / _ARCHIVE
    archive_path.write_bytes(buffer.getvalue())
    sc.addPyFile(archive_path.qualified().rstrip("/"))


def sanitize_text(text_col: str) -> Column:
    """Convert the column to valid UTF-8, replacing nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col(text_col).cast("string")), F.lit(""))


def slice_texts(texts: pa.Array) -> list[pa.Array]:
    """Split the array into slices of about `SLICE_BYTES` each, keeping every text whole."""
    sizes = pc.binary_length(texts).to_numpy()
    return [texts[row_slice] for row_slice in slice_by_cost(sizes, SLICE_BYTES)]


def map_texts(
    func: Callable[[pa.Array], pa.Array], return_type: str, text_col: str
) -> Column:
    """Apply `func` to `text_col` as an Arrow UDF. It must return one value per input text."""
    ship_library(SparkSession.active())

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in slice_texts(texts)])

    # Mark the UDF nondeterministic so the optimizer does not copy it into filters and run it twice.
    return F.arrow_udf(apply, return_type).asNondeterministic()(sanitize_text(text_col))
