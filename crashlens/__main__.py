from crashlens.cli import main

main()
