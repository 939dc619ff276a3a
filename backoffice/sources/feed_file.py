"""Writer of the delimited feed file: one header record, then detail records.

Values arrive already quoted, so the CSV writer (which would quote and escape
again) is not used: each record is rendered as one comma-joined line with
NULL fields left empty, and written as text.  The header record goes to its
own folder and the detail records are written in parallel parts; the
receiving side reads the header folder first, then the detail parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LINE_SEP = "\r\n"
CREATION_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"


def render_line(df: DataFrame) -> Column:
    """Comma-join all columns in order; NULL becomes an empty field, timestamps use the feed format."""
    parts = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.dataType.typeName() in ("timestamp", "timestamp_ntz"):
            c = F.date_format(c, CREATION_FORMAT)
        else:
            c = c.cast("string")
        parts.append(F.coalesce(c, F.lit("")))
    return F.concat_ws(",", *parts)


def write_feed(header: DataFrame, detail: DataFrame, path: str, line_sep: str = LINE_SEP) -> dict:
    """Write the feed under ``path`` (``header/`` and ``detail/``) and return the folders written."""
    head_lines = header.select(render_line(header).alias("value"))
    detail_lines = detail.select(render_line(detail).alias("value"))
    head_path, detail_path = f"{path}/header", f"{path}/detail"
    head_lines.write.mode("overwrite").option("lineSep", line_sep).text(head_path)
    detail_lines.write.mode("overwrite").option("lineSep", line_sep).text(detail_path)
    return {"header": head_path, "detail": detail_path}
