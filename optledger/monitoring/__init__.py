"""Run logging and health reports for the build and its feeds."""
