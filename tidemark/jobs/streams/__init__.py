"""Jobs that replay the shop's stored tables through the streaming sinks, with a stop and restart mid-stream."""
