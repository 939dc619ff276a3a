"""Fixed schemas of the source tables and how they are loaded.

Text columns come from fixed-width fields, so values may carry trailing blanks
that make equal codes compare unequal.  Every job therefore reads through
:func:`read_table`, which checks the file schema against the fixed one and
right-trims every text column (spaces only; leading blanks, case and inner
spaces are kept).  :func:`read_raw` gives the untouched values for audits of
the padding itself.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Column names and types of each source table, in table order.
SCHEMAS: dict[str, str] = {
    "employee": ("empl_no bigint, ssn string, f_name string, m_name string, l_name string, "
                 "prev_lname string, name_suffix string, addr1 string, addr2 string, city string, "
                 "state_id string, zip string, birthdate timestamp_ntz, hire_date timestamp_ntz, "
                 "home_orgn int"),
    "person": ("empl_no bigint, sex string, term_date timestamp_ntz, term_code string, "
               "status string, part_time string, empl_type string"),
    "payrate": ("empl_no bigint, classify string, cal_type string, fte decimal(5,2), "
                "annl_sal decimal(18,2), no_pays decimal(4,1)"),
    "posnhist": "empl_no bigint, classify string, enddate timestamp_ntz",
    "empuser": "empl_no bigint, page_no int, ftext1 string",
    "emp_certificate": ("empl_no bigint, number string, iss_date timestamp_ntz, "
                        "exp_date timestamp_ntz"),
    "clstable": "class_cd string, title string",
    "checkhis": ("empl_no bigint, check_no string, iss_date timestamp_ntz, pay_run string, "
                 "trans_date timestamp_ntz"),
    "checkhi2": "empl_no bigint, check_no string, code string, amt decimal(18,2)",
    "vendor": "vend_no string, ven_name string",
    "transact": ("vend_no string, check_no string, ck_date timestamp_ntz, yr string, "
                 "invoice string, enc_no string, trans_amt decimal(18,2), "
                 "trans_date timestamp_ntz, key_orgn string"),
    "purchase": ("po_no string, yr string, vend_no string, location string, "
                 "po_date timestamp_ntz, requestor string"),
    "payroll_journal": ("jrnl_no bigint, pay_run string, code string, key_orgn string, "
                        "post_date timestamp_ntz, amt decimal(18,2)"),
    "vendor_terms": "vend_no string, eff_date timestamp_ntz, net_days int",
}

# The tables of the entry load and its audits; ledger postings and vendor terms are kept elsewhere.
TABLES: tuple[str, ...] = tuple(name for name in SCHEMAS if name not in ("payroll_journal", "vendor_terms"))


class SchemaMismatch(ValueError):
    """A source table lacks a column of its fixed schema or has changed its type."""


_SIMPLE_TYPES = {
    "bigint": T.LongType(), "int": T.IntegerType(), "string": T.StringType(),
    "timestamp_ntz": T.TimestampNTZType(), "boolean": T.BooleanType(), "double": T.DoubleType(),
    "date": T.DateType(),
}


def ddl_schema(ddl: str) -> T.StructType:
    """A flat schema from ``name type, ...`` text, without needing a running session."""
    fields = []
    for part in re.split(r",\s*(?![^()]*\))", ddl.strip()):
        name, kind = part.split(None, 1)
        kind = kind.strip().lower()
        m = re.fullmatch(r"decimal\((\d+),\s*(\d+)\)", kind)
        dtype = T.DecimalType(int(m.group(1)), int(m.group(2))) if m else _SIMPLE_TYPES[kind]
        fields.append(T.StructField(name, dtype, True))
    return T.StructType(fields)


def schema_of(name: str) -> T.StructType:
    """The fixed schema of a source table."""
    return ddl_schema(SCHEMAS[name])


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def check_schema(name: str, actual: T.StructType) -> None:
    """Raise :class:`SchemaMismatch` unless every fixed column is present with its type."""
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for f in schema_of(name).fields:
        if f.name not in found:
            problems.append(f"missing column {f.name}")
        elif found[f.name] != f.dataType:
            problems.append(f"{f.name} is {found[f.name].simpleString()}, "
                            f"expected {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_raw(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read a table as stored, checked against its fixed schema, values untouched."""
    df = spark.read.parquet(table_path(base, name))
    check_schema(name, df.schema)
    return df.select(*[f.name for f in schema_of(name).fields])


def conform(df: DataFrame) -> DataFrame:
    """Right-trim every text column (the space character only)."""
    cols: list[Column] = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StringType):
            cols.append(F.rtrim(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read a table under its fixed schema with every text column right-trimmed."""
    return conform(read_raw(spark, base, name))


def read_source(spark: SparkSession, name: str, spec) -> DataFrame:
    """Read one source table from where ``spec`` says, checked against its fixed schema.

    ``spec`` is a folder holding ``<name>.parquet``; a ready DataFrame; or a
    dict: ``{"table": "catalog.schema.table"}`` for a catalog table, or
    ``{"format": "jdbc", "options": {...}}`` (any reader format with its
    options, and an optional ``"path"``) for a table in another system.  For
    JDBC, pass ``partitionColumn``, ``lowerBound``, ``upperBound`` and
    ``numPartitions`` in the options so the read is split across tasks;
    filters and column selections are pushed to the remote database.
    """
    if isinstance(spec, DataFrame):
        df = spec
    elif isinstance(spec, dict) and "table" in spec:
        df = spark.table(spec["table"])
    elif isinstance(spec, dict):
        reader = spark.read.format(spec.get("format", "parquet")).options(**spec.get("options", {}))
        df = reader.load(spec["path"]) if "path" in spec else reader.load()
    else:
        return read_raw(spark, spec, name)
    check_schema(name, df.schema)
    return df.select(*schema_of(name).fieldNames())


@dataclass
class Sources:
    """Lazily loaded, conformed source tables.

    Tables are read from ``base`` unless ``overrides`` names another place for
    them (see :func:`read_source`), so tables that live in different systems -
    a catalog, another folder, a remote database - combine in one job.
    """

    spark: SparkSession
    base: str
    overrides: dict = field(default_factory=dict)
    _cache: dict = field(default_factory=dict)

    def raw(self, name: str) -> DataFrame:
        """The table as stored, values untouched."""
        return read_source(self.spark, name, self.overrides.get(name, self.base))

    def table(self, name: str) -> DataFrame:
        """The table with every text column right-trimmed."""
        if name not in self._cache:
            self._cache[name] = conform(self.raw(name))
        return self._cache[name]

    def scan(self, name: str, stored: Column) -> DataFrame:
        """The table without the rows that fail ``stored``, a test of the values as stored.

        Tests of right-trimmed text never reach the files.  Trailing blanks only make
        text sort later, so ``>`` and ``>=`` on the stored text keep every row that
        passes them trimmed: use them here first, and again on the result.
        """
        return conform(self.raw(name).where(stored))

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)
