"""Log sources and sinks: keyed change logs as stored by a broker."""
