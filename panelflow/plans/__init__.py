"""The daily jobs: table management, extract, transform, load, report and their compositions."""
