"""Table access: Parquet scans with declared schemas, writes, and owned-path removal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tessera.session import new_run_dir, owns

_S, _L, _I, _B = T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType()
_TS, _D = T.TimestampNTZType(), T.DateType()


def _dec(p: int) -> T.DecimalType:
    return T.DecimalType(p, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Declared schemas of the business tables; reads never infer types.
SCHEMAS: dict[str, T.StructType] = {
    "shoppers": _struct(("customer_id", _L), ("full_name", _S), ("email", _S), ("city", _S),
                        ("registered_on", _D), ("active", _B)),
    "products": _struct(("product_id", _L), ("product_name", _S), ("category", _S),
                        ("price", _dec(10)), ("stock", _I), ("active", _B)),
    "purchase_orders": _struct(("order_id", _L), ("customer_id", _L), ("ordered_at", _TS),
                               ("total", _dec(12)), ("status", _S), ("branch_id", _I),
                               ("seller_id", _I), ("loaded_at", _TS)),
    "order_lines": _struct(("line_id", _L), ("order_id", _L), ("product_id", _L),
                           ("quantity", _I), ("unit_price", _dec(10)), ("loaded_at", _TS)),
    "accounts": _struct(("account_id", _L), ("account_number", _S), ("holder", _S),
                        ("balance", _dec(15)), ("branch", _S), ("opened_at", _TS),
                        ("last_modified", _TS), ("version", _I), ("active", _B)),
    "transfer_requests": _struct(("request_id", _L), ("requested_at", _TS), ("received_at", _TS),
                                 ("kind", _S), ("from_account", _S), ("to_account", _S),
                                 ("amount", _dec(15)), ("description", _S)),
    "branch_votes": _struct(("vote_id", _L), ("txn_id", _S), ("branch", _S), ("vote", _S),
                            ("voted_at", _TS), ("received_at", _TS)),
    "app_users": _struct(("user_id", _L), ("username", _S), ("email", _S), ("full_name", _S),
                         ("ssn", _S), ("phone", _S), ("is_active", _B), ("created_at", _TS),
                         ("last_login_at", _TS), ("roles", T.ArrayType(_S))),
    "articles": _struct(("content_id", _L), ("title", _S), ("body", _S), ("summary", _S),
                        ("status", _S), ("author_id", _L), ("created_at", _TS),
                        ("updated_at", _TS), ("published_at", _TS), ("view_count", _L),
                        ("tags", T.ArrayType(_S))),
    "audit_trail": _struct(("audit_id", _L), ("table_name", _S), ("operation", _S),
                           ("user_id", _L), ("username", _S), ("old_values", _S),
                           ("new_values", _S), ("logged_at", _TS), ("ip_address", _S),
                           ("user_agent", _S)),
    "books": _struct(("book_id", _L), ("title", _S), ("isbn", _S), ("pub_year", _I),
                     ("price", _dec(10)),
                     ("author", _struct(("first_name", _S), ("last_name", _S),
                                        ("birth_date", _D),
                                        ("address", _struct(("street", _S), ("number", _S),
                                                            ("city", _S),
                                                            ("postal_code", _S)))))),
    "transaction_log": _struct(("log_id", _L), ("txn_id", _L), ("logged_at", _TS), ("action", _S),
                               ("savepoint", _S), ("account_number", _S), ("amount", _dec(15))),
    "role_requests": _struct(("request_id", _L), ("requested_at", _TS), ("action", _S), ("user_id", _L),
                             ("role", _S), ("permissions", T.ArrayType(_S))),
    "content_requests": _struct(("request_id", _L), ("requested_at", _TS), ("actor_id", _L), ("content_id", _L),
                                ("action", _S), ("title", _S), ("body", _S), ("summary", _S), ("tags", T.ArrayType(_S))),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one table; business tables use their declared schema, others the file's."""
    if name in SCHEMAS:
        return read_declared(spark, table_path(data_dir, name), SCHEMAS[name])
    return spark.read.parquet(table_path(data_dir, name))


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def distinct_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table with exact copies counted once."""
    return read_table(spark, data_dir, name).distinct()


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "overwrite") -> str:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to a new folder of this run and read back, so that later steps start from files."""
    path = f"{new_run_dir(df.sparkSession, label)}/{label}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Quotes are doubled, white space and line breaks kept, times written to the microsecond. A null is an
# empty field and an empty text a quoted one.
_CSV = {"header": True, "escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False, "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def write_csv(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").options(**_CSV).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read what write_csv wrote, value for value."""
    # The reader turns an empty field into nullValue, which must differ from an empty text.
    return spark.read.schema(schema).options(**_CSV, multiLine=True, nullValue="\u0000").csv(path)


def delete_path(spark: SparkSession, path: str) -> bool:
    """Remove a folder that a job of this process wrote; refuses any other path."""
    if not owns(path):
        raise PermissionError(f"refusing to delete a path this run did not create: {path}")
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.delete(jpath, True))
