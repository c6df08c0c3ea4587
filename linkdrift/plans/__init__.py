"""End-to-end jobs: import a dump, merge it, rebuild the results and publish."""
