"""Multi-step jobs: loading the star, the end-to-end refresh, stage counts."""
