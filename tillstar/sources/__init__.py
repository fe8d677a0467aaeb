"""Sources and sinks: landing-file listing and CSV scans, warehouse tables
on files or JDBC, quarantine and metric stores."""
