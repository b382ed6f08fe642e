"""Graph algorithms implemented as iterative joins over an edge DataFrame with ``src`` and ``dst`` columns.

Graphs are never collected to the driver. Each algorithm runs to convergence and checkpoints its state to the shared
scratch directory, which truncates the query plan and tolerates executor loss. Edges are read many times, so
materialize them before passing them in.
"""
