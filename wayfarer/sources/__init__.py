"""Sources and sinks: landed feed payloads, the stop catalogue, the archive and the warehouse."""
