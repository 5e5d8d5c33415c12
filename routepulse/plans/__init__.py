"""Composed jobs: report refreshes and incremental maintenance of the scoreboard."""
