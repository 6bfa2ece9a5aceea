"""Zipped update files, opened on the executors.

Each landed file is one zip holding one tab-separated member. A zip cannot be split,
so one task opens each file whole (update files are a few megabytes) and emits its
lines in Arrow batches through ``mapInPandas``. The per-file function imports only
the standard library and pandas, so workers need nothing from this package.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ZIP_LINES_SCHEMA = (
    "path string, member string, line_no int, line string, "
    "utf8 boolean, field_count int, readable boolean"
)

def _zip_line_reader(flush_rows: int = 20_000):
    """The per-partition function, built as a closure so that it is shipped to the
    workers by value."""

    def _zip_lines(batches):
        """(path, content) batches -> one row per member line. A file that does not open as
        a zip (``readable`` false) or holds no line gives one row, with the rest NULL."""
        import io
        import zipfile

        import pandas as pd

        cols = ("path", "member", "line_no", "line", "utf8", "field_count", "readable")

        def frame(buf):
            return pd.DataFrame(
                {c: pd.Series(v, dtype="object") for c, v in zip(cols, buf)}
            ).astype({"line_no": "Int32", "field_count": "Int32", "utf8": "boolean", "readable": "boolean"})

        buf = tuple([] for _ in cols)
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                try:
                    with zipfile.ZipFile(io.BytesIO(content)) as zf:
                        members = [(i.filename, zf.read(i)) for i in zf.infolist() if not i.is_dir()]
                except Exception:
                    row = (path, None, None, None, None, None, False)
                    for b, v in zip(buf, row):
                        b.append(v)
                    continue
                if not any(data for _, data in members):
                    for b, v in zip(buf, (path, None, None, None, None, None, True)):
                        b.append(v)
                for name, data in members:
                    pieces = data.split(b"\n")
                    if pieces and pieces[-1] == b"":
                        pieces.pop()
                    for no, raw in enumerate(pieces, 1):
                        if raw.endswith(b"\r"):
                            raw = raw[:-1]
                        try:
                            text = raw.decode("utf-8")
                            row = (path, name, no, text, True, text.count("\t") + 1, True)
                        except UnicodeDecodeError:
                            row = (path, name, no, None, False, None, True)
                        for b, v in zip(buf, row):
                            b.append(v)
                        if len(buf[0]) >= flush_rows:
                            yield frame(buf)
                            buf = tuple([] for _ in cols)
            if buf[0]:
                yield frame(buf)
                buf = tuple([] for _ in cols)
        if buf[0]:
            yield frame(buf)

    return _zip_lines


def zip_lines(files: DataFrame) -> DataFrame:
    """Lines of every zip in ``files`` (columns ``path`` and ``content``).

    Lines split at ``\\n`` with a trailing ``\\r`` removed; the empty text after a
    final newline is not a line; ``line`` is NULL when the bytes are not UTF-8. A file
    without lines, or one that does not open, has one row with a NULL ``line_no``.
    """
    return files.select("path", "content").mapInPandas(_zip_line_reader(), ZIP_LINES_SCHEMA)


def landed_files(spark: SparkSession, landing_dir: str, glob: str = "*.zip") -> DataFrame:
    """Zip files under a landing folder, as the ``binaryFile`` source reads them:
    ``path, modified_at, length, content``."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(landing_dir)
        .select("path", F.col("modificationTime").alias("modified_at"), "length", "content")
    )


def file_name_of(path_col: str = "path"):
    """Last path segment without a final ``.zip``."""
    return F.regexp_replace(F.element_at(F.split(F.col(path_col), "/"), -1), r"\.zip$", "")
