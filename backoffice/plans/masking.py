"""A copy of the HR and payroll tables with identities replaced, for tests and training.

Replacements are computed from a secret and the value alone, so they need no
lookup table, agree between tables and runs, and don't depend on which other
rows there are.  Only a key derived from the secret leaves the calling process,
inside the functions that Spark sends to its tasks: it is no part of a plan, so
neither ``explain()`` nor an event log shows it.
"""

from __future__ import annotations

import hashlib
import re
import secrets

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from backoffice.session import new_run_id, shared_dir
from backoffice.sources.tables import Sources

# Masked text: a marker and 40 hexadecimal digits.  Masked numbers fill the upper half of the positive range.
_MASKED_TEXT = re.compile(r"~[0-9a-f]{40}")
_HALF = 31
_LOWEST = -(1 << 61)
_FIRST_MASKED = 1 << 62
_ROUNDS = 6

# Columns of the masked employee table: the kind of value (equal kinds share replacements) or None to keep it.
EMPLOYEE_COLUMNS: dict[str, str | None] = {
    "empl_no": "number", "ssn": "ssn", "f_name": "first name", "l_name": "surname", "prev_lname": "surname",
    "hire_date": None, "home_orgn": None,
}
KEYED_TABLES: tuple[str, ...] = ("person", "payrate", "posnhist", "checkhis", "checkhi2")


class Mask:
    """One-to-one replacements under a secret."""

    def __init__(self, secret: str):
        self._key = hashlib.sha256(secret.encode()).digest()

    def number(self, value: int) -> int:
        """A number at or above 2**62 for one from -2**61 up to 2**61; a Feistel network keeps it one-to-one."""
        if not _LOWEST <= value < -_LOWEST:
            raise ValueError("a number is too large to mask, or masked already")
        left, right = divmod(value - _LOWEST, 1 << _HALF)
        for i in range(_ROUNDS):
            digest = hashlib.blake2b(b"%d:%d" % (i, right), key=self._key, digest_size=4).digest()
            left, right = right, left ^ int.from_bytes(digest, "big") >> 1
        return _FIRST_MASKED + (left << _HALF) + right

    def text(self, kind: str, value: str) -> str:
        """A marker and a keyed 160-bit hash; text that looks like one stops the job, since it could equal a replacement."""
        if _MASKED_TEXT.fullmatch(value):
            raise ValueError("a text looks masked already")
        return "~" + hashlib.blake2b(f"{kind}:{value}".encode(), key=self._key, digest_size=20).hexdigest()


def _per_distinct(values: pa.Array, replace, kind: pa.DataType) -> pa.Array:
    """Apply a function once per distinct value of a batch."""
    coded = values.dictionary_encode()
    return pa.array([replace(v) for v in coded.dictionary.to_pylist()], kind).take(coded.indices)


def masked_number(column: str, mask: Mask) -> Column:
    """The replaced numbers of a column; NULL stays."""

    @F.arrow_udf("bigint")
    def replaced(values: pa.Array) -> pa.Array:
        return _per_distinct(values, mask.number, pa.int64())

    return replaced(F.col(column)).alias(column)


def masked_text(column: str, kind: str, mask: Mask) -> Column:
    """The replaced texts of a column, compared without trailing blanks; NULL stays and blank text becomes ''."""

    @F.arrow_udf("string")
    def replaced(values: pa.Array) -> pa.Array:
        return _per_distinct(values, lambda v: mask.text(kind, v) if v else "", pa.string())

    return replaced(F.rtrim(F.col(column))).alias(column)


def masked_employee(employee: DataFrame, mask: Mask) -> DataFrame:
    """Every employee row, repeats included, with identities replaced and other personal columns left out."""
    return employee.select(*[
        F.col(c) if kind is None else masked_number(c, mask) if kind == "number" else masked_text(c, kind, mask)
        for c, kind in EMPLOYEE_COLUMNS.items()])


def masked_keys(table: DataFrame, mask: Mask) -> DataFrame:
    """A table with all rows and columns as stored, except for the replaced employee number."""
    return table.select(*[masked_number(c, mask) if c == "empl_no" else F.col(c) for c in table.columns])


def write_masked_tables(src: Sources, secret: str, out_dir: str) -> dict[str, str]:
    """Write the six masked tables as ``<out_dir>/<table>.parquet``; returns their paths by name."""
    mask = Mask(secret)
    tables = {"employee": masked_employee(src.raw("employee"), mask)} | {t: masked_keys(src.raw(t), mask) for t in KEYED_TABLES}
    paths = {name: f"{out_dir}/{name}.parquet" for name in tables}
    for name, table in tables.items():
        table.write.parquet(paths[name])
    return paths


def run_masked_hr_extract(spark: SparkSession, source_dir: str, secret: str | None = None,
                          out_dir: str | None = None) -> DataFrame:
    """Write all masked tables and return the employee table as written.

    Pass the same secret to get the same replacements again.  Without one, a
    secret is drawn at random and forgotten, so that nobody can repeat them.
    """
    target = out_dir or shared_dir(spark, "masked", new_run_id())
    paths = write_masked_tables(Sources(spark, source_dir), secret or secrets.token_hex(32), target)
    return spark.read.parquet(paths["employee"])
