"""Sources and sinks: the message log, the bronze layer and warehouse tables."""
