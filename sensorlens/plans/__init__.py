"""End-to-end batch jobs that read from and write to locations given by the caller."""
