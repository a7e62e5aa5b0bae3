"""Structured Streaming jobs that incrementally update the layers and reports as files arrive.

Records can arrive years late and must still be counted, so no job drops rows with a watermark. Each
job stores its tables and checkpoint under one root directory and can be safely stopped at any time.
"""
