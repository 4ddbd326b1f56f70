"""Helpers for running Python in Spark tasks: library distribution, size-bounded text batches and shared storage I/O."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import quote
from weakref import WeakSet

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

import hirelens
from hirelens.llm.kernels.arrays import bounded_slices
from hirelens.sources.files import FileSystemClient
from hirelens.sources.scratch import create_scratch_dir

SLICE_BYTES = 2 << 20

_contexts_with_library = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, once per application."""
    if spark.sparkContext in _contexts_with_library:
        return
    package_dir = Path(hirelens.__file__).parent
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zip_file:
        for source in sorted(package_dir.rglob("*.py")):
            zip_file.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    fs_client = FileSystemClient(spark)
    path = f"{create_scratch_dir(spark, 'code')}/hirelens-{uuid.uuid4().hex}.zip"
    fs_client.create(path, archive.getvalue())
    spark.sparkContext.addPyFile(quote(fs_client.qualified(path), safe=":/@"))
    _contexts_with_library.add(spark.sparkContext)


def release_unused_memory() -> None:
    """Return unused Arrow pool memory to the OS, since Python workers stay alive alongside the executor after a task."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_batches(
    rows: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], Iterable], schema: str
) -> DataFrame:
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from work(batches)
        release_unused_memory()

    ship_library(rows.sparkSession)
    return rows.mapInArrow(process_partition, schema)


def iter_text_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about `SLICE_BYTES` of `text` each, to bound a task's memory usage."""
    for batch in batches:
        for begin, end in bounded_slices(
            pc.binary_length(batch["text"]).to_numpy(), SLICE_BYTES
        ):
            yield batch.slice(begin, end - begin)
        release_unused_memory()


def map_texts(
    rows: DataFrame, work: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Apply `work` to each size-bounded slice of `rows`. It must return a dict of column names to arrays."""

    def process_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(work(text_slice))
            for text_slice in iter_text_slices(batches)
        )

    return map_batches(rows, process_slices, schema)


def _locate(qualified_path: str) -> tuple[fs.FileSystem, str]:
    scheme, _, path = qualified_path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + path.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(path, safe=':/@')}"
    )


def open_file(qualified_path: str) -> pa.NativeFile:
    filesystem, path = _locate(qualified_path)
    return filesystem.open_input_file(path)


@contextmanager
def new_file(qualified_path: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it on success, so a failed task never commits partial output."""
    filesystem, path = _locate(qualified_path)
    parent_dir, _, filename = path.rpartition("/")
    temp_path = f"{parent_dir}/.{filename}.{uuid.uuid4().hex}.draft"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)
