"""End-to-end pipelines that chain several jobs, and the job registry for the CLI."""
