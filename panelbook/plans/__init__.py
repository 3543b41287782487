"""Multi-step pipelines that read inputs from storage and publish their outputs."""
