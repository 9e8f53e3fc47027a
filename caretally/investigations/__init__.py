"""Root cause analysis for failed checks, such as missing NPIs and excluded records."""
