"""Jobs that chain operators into pipelines and persist their output for safe reruns."""
