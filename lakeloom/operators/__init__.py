"""DataFrame-to-DataFrame operators: staging models, marts, checks, change capture, history, lake metadata."""
