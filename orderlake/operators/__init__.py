"""DataFrame operators of the mailbox pipeline, warehouse load and reports."""
