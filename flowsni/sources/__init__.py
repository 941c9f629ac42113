"""Sources and sinks: typed flow tables, raw flow log text, stored profiles, datasets, reports."""
