"""ZIP archives of headered CSV files, read in parallel.

Spark's CSV source cannot look inside archives. ``binaryFile`` lists the archives
without loading them; ``mapInArrow`` then opens each one by its path inside a task
and streams every ``.csv`` member through Arrow's CSV tokenizer, so an archive may
be larger than memory, and member names never become paths on disk. Values come out as strings and are typed by the same JVM
expressions as plain CSV reads. Parallelism is one task per group of archives,
since an archive is not splittable.
"""

from __future__ import annotations

import csv
import io
import zipfile
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.csv as pacsv
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quarry.session import filesystem, ship_package
from quarry.sources.csv import MISSING_TOKENS, typed_from_strings


def _members(names: Sequence[str], suffix: str):
    column_types = {n: pa.string() for n in names}
    convert = pacsv.ConvertOptions(column_types=column_types, include_columns=list(names),
                                   strings_can_be_null=False, quoted_strings_can_be_null=False)
    parse = pacsv.ParseOptions(delimiter=",", quote_char='"', double_quote=True, newlines_in_values=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                files, name = filesystem(path)
                with files.open_input_file(name) as stored, zipfile.ZipFile(stored) as archive:
                    for info in archive.infolist():
                        if info.is_dir() or not info.filename.lower().endswith(suffix):
                            continue
                        with io.BufferedReader(archive.open(info)) as member:
                            header = next(csv.reader([member.readline().decode("utf-8-sig")]), [])
                            if not member.peek(1):
                                continue
                            reader = pacsv.open_csv(member, read_options=pacsv.ReadOptions(column_names=header),
                                                    parse_options=parse, convert_options=convert)
                            for rb in reader:
                                if rb.num_rows:
                                    yield pa.RecordBatch.from_arrays([rb.column(n) for n in names], names=list(names))
    return run


def read_zipped_csv(spark: SparkSession, path: str, schema: T.StructType, member_suffix: str = ".csv",
                    na_values: Sequence[str] = MISSING_TOKENS, archive_glob: str = "*.zip") -> DataFrame:
    """Rows of every ``member_suffix`` member of every archive under ``path``, typed by ``schema``.

    An empty member, or one with a header alone, has no rows.
    """
    ship_package(spark)
    archives = (spark.read.format("binaryFile").option("pathGlobFilter", archive_glob)
                .option("recursiveFileLookup", "true").load(path).select("path"))
    names = [f.name for f in schema.fields]
    ddl = ", ".join(f"`{n}` string" for n in names)
    raw = archives.mapInArrow(_members(names, member_suffix.lower()), ddl)
    return typed_from_strings(raw, schema, na_values)
