"""Streaming jobs. They take the batch job arguments plus `every` and `state_partitions`.

Without `every`, a job processes all available files, stops, and returns its table. With a trigger
interval such as "1 minute" it keeps running. In both modes, restarting with the same output
directory resumes from its checkpoints. Late data is never dropped, so there are no watermarks,
and state is stored in RocksDB rather than on the heap. `state_partitions` sets the number of state
store partitions and is fixed on the first run, so size it for the expected peak daily load.
"""
