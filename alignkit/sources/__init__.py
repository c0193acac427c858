from alignkit.sources.tables import SCHEMAS, MSG, MESSAGES, Tables, read_table, read_split

__all__ = ["SCHEMAS", "MSG", "MESSAGES", "Tables", "read_table", "read_split"]
