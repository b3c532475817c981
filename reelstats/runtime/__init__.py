"""What every job needs from the cluster: a session, storage access and scratch space."""
