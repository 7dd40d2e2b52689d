"""Writers: files, JDBC tables, key-value stores and message topics."""
