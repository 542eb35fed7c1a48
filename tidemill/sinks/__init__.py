"""Writers: text lines, routed folders, upsert tables, JDBC, keyed topics and warehouse loads."""
