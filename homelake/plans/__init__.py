"""Composed jobs: staging and curation plans, the layer jobs that write the
lake, and jobs over a folder of exported tables."""
