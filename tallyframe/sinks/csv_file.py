"""One sorted CSV file, for spreadsheets and for programs that read a single file."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.operators.ranks import number_rows
from tallyframe.session import freeze, scratch_path

COPY_BYTES = 1 << 23


def csv_field(text: Column) -> Column:
    """A CSV field: quoted if it holds a comma, double quote, CR or LF; NULL is empty."""
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(text.rlike('[,"\r\n]'), quoted).otherwise(text), F.lit(""))


def write_csv_file(records: DataFrame, header: str, path: str, replace: bool = False) -> DataFrame:
    """Write column ``record`` of ``records`` below ``header`` to the file ``path``, sorted by bytes; each ends with LF.

    Returns the records of the file as ``record_no, record``. Fails if ``path`` exists, unless ``replace`` is set.
    Sorting and numbering are shared by all tasks and leave sorted parts; one task then joins these, some megabytes at
    a time. The file gets its name when it is whole. Executors must reach ``path`` and the checkpoint folder.
    """
    spark = records.sparkSession
    store, target = fs.FileSystem.from_uri(path)
    if not replace and store.get_file_info(target).type != fs.FileType.NotFound:
        raise FileExistsError(path)
    numbered = number_rows(records.select("record"), ["record"], "place").select((F.col("place") + 1).cast("long").alias("record_no"), "record")
    first = spark.range(1).select(F.lit(1).cast("long").alias("record_no"), F.lit(header).alias("record"))
    numbered = freeze(first.union(numbered))

    parts = scratch_path(spark, "csv")
    ordered = numbered.repartitionByRange("record_no").sortWithinPartitions("record_no")
    ordered.select("record").write.text(parts, compression="none", lineSep="\n")

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _ in range(batch.num_rows):
                source, folder = fs.FileSystem.from_uri(parts)
                sink, whole = fs.FileSystem.from_uri(f"{path}.{uuid.uuid4().hex}")
                names = sorted(f.path for f in source.get_file_info(fs.FileSelector(folder)) if f.base_name.startswith("part-"))
                with sink.open_output_stream(whole) as out:
                    for name in names:
                        with source.open_input_stream(name) as part:
                            while piece := part.read(COPY_BYTES):
                                out.write(piece)
                yield pa.RecordBatch.from_pydict({"written": [whole]})

    written = spark.range(1).coalesce(1).mapInArrow(join, "written string").first()[0]
    store.move(written, target)
    return numbered
