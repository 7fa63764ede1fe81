"""Composed jobs: publishing, settlement runs, full cycles and checked table loads."""
