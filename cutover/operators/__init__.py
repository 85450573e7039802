"""DataFrame operators of a migration: translate, copy, retire, build views, reconcile, look up."""
