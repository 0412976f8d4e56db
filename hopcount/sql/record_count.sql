SELECT zone, path, records FROM rcount
