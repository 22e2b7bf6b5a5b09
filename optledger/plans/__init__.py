"""The build pipeline: from raw feeds to the staging, history and target tables and the serving views."""
