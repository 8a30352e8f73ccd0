"""A sink that streams ordered text chunks to named files."""

import os
import uuid
from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame

from termloom.sources.files import Location


def write_text_files(chunks: DataFrame, folder: Location) -> None:
    """Write the ``text`` for each ``path`` under ``folder`` as UTF-8, ordered by ``piece``.

    Spark sorts the chunks, spilling as needed, and a task appends them batch by batch, so no file
    is ever held in memory. Spark's built-in partitioned writer cannot name its files, ends every
    row with a separator and commits folders sequentially. Each file is written atomically,
    and task retries are idempotent.
    """
    uri = folder.uri().replace("s3a://", "s3://", 1)

    def iter_path_buffers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, pa.Buffer]]:
        for batch in filter(len, batches):
            paths = pc.run_end_encode(batch["path"])
            texts = batch["text"].cast(pa.large_string())
            _, offsets, data = texts.buffers()
            bounds = np.frombuffer(offsets, np.int64)[[0, *paths.run_ends.to_pylist()]]
            for path, (start, end) in zip(
                paths.values.to_pylist(), pairwise(bounds), strict=True
            ):
                yield path, data[start:end]

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        file_count = 0
        for path, path_buffers in groupby(iter_path_buffers(batches), itemgetter(0)):
            target_path = f"{root}/{path}"
            parent_dir = os.path.dirname(target_path)
            temp_path = f"{parent_dir}/.{uuid.uuid4().hex}"
            file_system.create_dir(parent_dir)
            with file_system.open_output_stream(temp_path) as stream:
                for _, data in path_buffers:
                    stream.write(data)
            file_system.move(temp_path, target_path)
            file_count += 1
        yield pa.record_batch({"files": [file_count]})

    sorted_chunks = chunks.repartition("path").sortWithinPartitions("path", "piece")
    file_counts = sorted_chunks.select("path", "text").mapInArrow(
        write_partition, "files BIGINT"
    )
    file_counts.write.format("noop").mode("append").save()
