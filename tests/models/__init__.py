"""Pure-Python reference models that apply calls sequentially, used to verify the batch jobs."""
