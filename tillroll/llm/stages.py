"""Run a pipeline of corpus stages. Each stage's output is written as Parquet and read back by the next stage."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources import folders

# A (name, transform) pair. The transform takes the session, the current documents and the input tables folder.
Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]

_INPUT_MARKER_PREFIX = "_input_"


def run_stages(
    documents: DataFrame, stages: Sequence[Stage], tables_folder: str
) -> DataFrame:
    """Run the stages in order and return the final output, which is stored in the shared folder.

    A stage's intermediate input and temporary data are deleted as soon as its output is written, so
    peak storage is that of a single stage regardless of pipeline length.
    """
    spark = documents.sparkSession
    temp_folder = folders.create_temp_folder(spark)
    previous_name = None
    for name, transform in stages:
        with folders.working_copies():
            documents = folders.write_table(
                transform(spark, documents, tables_folder), f"{temp_folder}/{name}"
            )
        if previous_name:
            folders.discard(spark, f"{temp_folder}/{previous_name}")
        previous_name = name
    return documents


def resume_stages(
    documents: DataFrame,
    stages: Sequence[Stage],
    tables_folder: str,
    checkpoint_folder: str,
) -> DataFrame:
    """Run the stages that have no checkpoint at ``<checkpoint_folder>/<stage name>`` and return the final output.

    Each output is moved to its checkpoint path only once fully written, so an interrupted run loses
    at most one stage. ``documents`` must be read directly from files. Raises ``ValueError`` if the
    checkpoint folder was created from different input files.
    """
    spark = documents.sparkSession
    _mark_input_fingerprint(checkpoint_folder, documents)
    for name, transform in stages:
        if not folders.exists(spark, f"{checkpoint_folder}/{name}"):
            staging_path = (
                f"{checkpoint_folder}/{folders.generate_unique_name('_unfinished')}"
            )
            with folders.working_copies():
                transform(spark, documents, tables_folder).write.parquet(staging_path)
            folders.move_folder(spark, staging_path, f"{checkpoint_folder}/{name}")
        documents = spark.read.parquet(f"{checkpoint_folder}/{name}")
    return documents


def _mark_input_fingerprint(folder: str, documents: DataFrame) -> None:
    """Mark the folder with a hash of the input files' paths, sizes and modification times. Raise on a mismatch."""
    spark = documents.sparkSession
    file_hash_expr = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time) AS file"
    (fingerprint,) = (
        documents.selectExpr(file_hash_expr)
        .distinct()
        .selectExpr("hex(coalesce(bit_xor(file), 0))")
        .first()
    )
    markers = {
        name
        for name in folders.list_folder(spark, folder)
        if name.startswith(_INPUT_MARKER_PREFIX)
    }
    if markers - {_INPUT_MARKER_PREFIX + fingerprint}:
        raise ValueError(
            f"{folder} holds the results of other documents. Choose a new folder."
        )
    folders.make_folder(spark, f"{folder}/{_INPUT_MARKER_PREFIX}{fingerprint}")
