"""Entry points for the multi-step pipelines: the model build and the nightly refresh."""
