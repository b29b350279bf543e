"""Job plans: the mailbox run, the warehouse load and the named jobs over a table folder."""
