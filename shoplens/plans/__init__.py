"""Jobs and table builds: the tiering pipeline, sinks and incremental maintenance."""
