"""Jobs that sync the shop's tables, first from the prior database snapshot and then from the current one."""
