"""Writers for lake tables, versioned tables, CSV exports, JDBC and topics."""
