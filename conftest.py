import os

# Must be set before NumPy is imported, or OpenBLAS threads would compete with Spark tasks for the same cores.
os.environ.setdefault("OPENBLAS_NUM_THREADS", "1")
