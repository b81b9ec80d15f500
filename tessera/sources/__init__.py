from tessera.sources.tables import (SCHEMAS, read_table, read_declared, write_table,
                                    distinct_table, delete_path)

__all__ = ["SCHEMAS", "read_table", "read_declared", "write_table", "distinct_table",
           "delete_path"]
