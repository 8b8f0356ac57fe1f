"""Multi-step jobs: labelled posts, report refreshes and incremental maintenance."""
