"""Individual load and report steps, exposed as standalone queries over full tables.

Use these for debugging, to inspect the output of one step without running the rest of the pipeline.
"""
